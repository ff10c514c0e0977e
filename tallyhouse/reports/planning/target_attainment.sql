WITH actuals AS (
  SELECT brand_id, strftime(created_at, '%Y-%m') AS month, sum(gmv) AS sold
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND created_at::DATE BETWEEN '2021-01-01' AND '2021-04-14'
  GROUP BY ALL
),
targets AS (
  SELECT try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand_id,
    plan_month AS month, max(target_gmv) AS wanted
  FROM plan_figures
  WHERE src = 'brand_target' AND plan_month BETWEEN '2021-01' AND '2021-04'
  GROUP BY ALL
),
grid AS (
  SELECT brand_id, unnest(['2021-01', '2021-02', '2021-03', '2021-04']) AS month
  FROM (SELECT brand_id FROM actuals UNION SELECT brand_id FROM targets)
  WHERE brand_id IS NOT NULL
)
SELECT brand_id, month, coalesce(sold, 0) AS actual_gmv, wanted::DECIMAL(28, 2) AS target_gmv,
  sum(coalesce(sold, 0)) OVER so_far AS actual_ytd,
  sum(coalesce(wanted, 0)) OVER so_far AS target_ytd,
  actual_gmv / nullif(wanted, 0) AS attainment,
  actual_ytd / nullif(target_ytd, 0) AS attainment_ytd
FROM grid LEFT JOIN actuals USING (brand_id, month) LEFT JOIN targets USING (brand_id, month)
WINDOW so_far AS (PARTITION BY brand_id ORDER BY month)
