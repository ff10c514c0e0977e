WITH repeat_buyers AS (
  SELECT bar_code, count(DISTINCT created_at::DATE) AS days, sum(count_coll) AS units,
    max(created_at::DATE) - min(created_at::DATE) AS span
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND created_at::DATE BETWEEN '2020-04-14' AND '2021-04-14'
  GROUP BY bar_code, user_id
  HAVING days >= 2
)
SELECT DATE '2020-10-17' AS start_date, DATE '2021-04-15' AS end_date, bar_code,
  count(*) AS rp_byr_cnt,
  avg(span / (days - 1)) AS avg_rp_window,
  avg(units / days) AS avg_rp_quantity
FROM repeat_buyers
GROUP BY bar_code
HAVING rp_byr_cnt > 100
