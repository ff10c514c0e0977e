WITH lines AS (
  SELECT *,
    strftime(created_at, '%m%d') <= '0414' AS ytd,
    strftime(created_at, '%m%d') BETWEEN '0401' AND '0414' AS mtd
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_id <> 130
)
SELECT DATE '2021-04-14' AS stat_date, brand_type, bar_code, brand_id,
  year(created_at)::INT AS stat_year,
  sum(gmv) AS gmv_y,
  sum(order_goods_amount) AS pay_amount_y,
  sum(count_coll)::BIGINT AS quantity_y,
  count(DISTINCT user_id) AS buyer_cnt_y,
  count(DISTINCT order_id) AS order_cnt_y,
  sum(gmv * ytd::INT) AS gmv_ytd,
  sum(order_goods_amount * ytd::INT) AS pay_amount_ytd,
  sum(count_coll * ytd::INT)::BIGINT AS quantity_ytd,
  count(DISTINCT user_id) FILTER (ytd) AS buyer_cnt_ytd,
  count(DISTINCT order_id) FILTER (ytd) AS order_cnt_ytd,
  sum(gmv * mtd::INT) AS gmv_mtd,
  sum(order_goods_amount * mtd::INT) AS pay_amount_mtd,
  sum(count_coll * mtd::INT)::BIGINT AS quantity_mtd,
  count(DISTINCT user_id) FILTER (mtd) AS buyer_cnt_mtd,
  count(DISTINCT order_id) FILTER (mtd) AS order_cnt_mtd
FROM lines
GROUP BY ALL
