WITH days AS (
  SELECT user_id, bar_code, created_at::DATE AS day, count(DISTINCT order_id) AS orders,
    sum(count_coll) AS units, sum(order_goods_amount) AS paid, avg(order_goods_amount) AS mean_paid
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND created_at::DATE BETWEEN '2020-04-14' AND '2021-04-14'
  GROUP BY ALL
)
SELECT user_id, bar_code,
  min(day) AS min_create_date,
  max(day) AS max_create_date,
  (max(day) - min(day))::INT AS time_gap,
  (DATE '2021-04-15' - max(day))::INT AS recency,
  sum(orders)::BIGINT AS order_cnt,
  sum(units)::BIGINT AS quantity,
  coalesce(sum(orders) FILTER (day > '2020-10-17'), 0)::BIGINT AS order_cnt_180d,
  count(*) AS order_days,
  count(*) FILTER (day > '2020-10-17') AS order_days_180d,
  sum(paid) AS sum_paid_amount,
  avg(paid) AS avg_day_paid_amount,
  avg(mean_paid) AS avg_brand_order_paid_amount
FROM days
GROUP BY user_id, bar_code
