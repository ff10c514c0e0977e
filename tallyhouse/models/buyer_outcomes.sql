-- The known columns of the repurchase propensity.
SELECT user_id,
  (DATE '2021-03-01' - max(created_at::DATE) FILTER (created_at < '2021-03-01'))::INT AS recency,
  bool_or(strftime(created_at, '%Y-%m') = '2021-03')::INT AS repurchased
FROM order_goods
WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
  AND user_id IS NOT NULL
GROUP BY user_id
HAVING recency IS NOT NULL
