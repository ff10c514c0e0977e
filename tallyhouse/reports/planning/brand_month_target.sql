SELECT plan_month AS month,
  try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand_id,
  brand_name, target_gmv
FROM plan_figures
WHERE src = 'brand_target' AND start_time >= '2021-01'
