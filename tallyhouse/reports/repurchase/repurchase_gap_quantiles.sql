WITH days AS (
  SELECT DISTINCT user_id, bar_code, created_at::DATE AS day
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND user_id IS NOT NULL AND bar_code <> ''
),
gaps AS (
  SELECT bar_code, (day - lag(day) OVER (PARTITION BY user_id, bar_code ORDER BY day))::INT AS gap
  FROM days
)
SELECT bar_code, count(*) AS gap_cnt, quantile_disc(gap, 0.25) AS gap_p25,
  quantile_disc(gap, 0.5) AS gap_p50, quantile_disc(gap, 0.9) AS gap_p90
FROM gaps
WHERE gap IS NOT NULL
GROUP BY bar_code
