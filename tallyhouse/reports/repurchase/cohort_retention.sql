WITH pooled AS (
  SELECT id_code, unnest([brand_id, 0]) AS brand, gmv, date_trunc('month', created_at) AS month
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND id_code IS NOT NULL AND brand_id NOT IN (7, 130)
),
lines AS (SELECT *, min(month) OVER (PARTITION BY id_code, brand) AS cohort FROM pooled),
grid AS (
  SELECT brand, cohort, count(DISTINCT id_code) AS cohort_size,
    unnest(generate_series(cohort, TIMESTAMP '2021-04-01', INTERVAL 1 MONTH)) AS month
  FROM lines GROUP BY brand, cohort
)
SELECT brand AS brand_id, strftime(cohort, '%Y-%m') AS cohort_month,
  date_diff('month', cohort, month)::INT AS months_since, cohort_size,
  count(DISTINCT id_code) AS active_buyers,
  coalesce(sum(gmv), 0) AS gmv,
  active_buyers / cohort_size AS retention
FROM grid LEFT JOIN lines USING (brand, cohort, month)
GROUP BY brand, cohort, month, cohort_size
