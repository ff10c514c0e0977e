-- The known columns of the buyer segments.
SELECT user_id, (DATE '2021-04-15' - max(created_at::DATE))::INT AS recency,
  count(DISTINCT order_id) AS order_cnt, coalesce(sum(order_goods_amount), 0) AS paid_amount
FROM order_goods
WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
  AND user_id IS NOT NULL AND created_at::DATE BETWEEN '2020-04-14' AND '2021-04-14'
GROUP BY user_id
