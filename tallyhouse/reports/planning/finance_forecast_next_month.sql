WITH forecasts AS (
  SELECT left(predict_time, 7) AS predict_month, left(dt, 7) AS made_in, gmv, quantity,
    try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand
  FROM plan_figures
  WHERE src = 'forecast'
    AND try_cast(dt AS DATE) + INTERVAL 1 MONTH
      = date_trunc('month', try_cast(predict_time AS DATE))
)
SELECT brand AS brand_id, predict_month, made_in AS dt, sum(gmv) AS predicted_gmv,
  sum(quantity)::BIGINT AS predicted_quantity
FROM (
  FROM forecasts WHERE brand IS DISTINCT FROM 0
  UNION ALL SELECT * REPLACE (0 AS brand) FROM forecasts
)
GROUP BY ALL
