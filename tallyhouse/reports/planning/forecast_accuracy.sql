WITH lines AS (
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
),
cells AS (
  SELECT try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand,
    bar_code, left(predict_time, 7) AS month,
    date_diff('month', dt::DATE, predict_time::DATE)::INT AS months_ahead, sum(gmv) AS forecast
  FROM plan_figures
  WHERE src = 'forecast' AND dt LIKE '%-01' AND bar_code IS NOT NULL AND gmv IS NOT NULL
    AND predict_time < '2021-04-01'
  GROUP BY ALL
),
compared AS (
  SELECT *, (
    SELECT coalesce(sum(gmv), 0) FROM lines l
    WHERE l.bar_code = c.bar_code AND strftime(created_at, '%Y-%m') = c.month
  ) AS actual
  FROM cells c
  WHERE brand IS NOT NULL AND months_ahead >= 1
)
SELECT brand AS brand_id, months_ahead, count(*) AS cell_cnt, sum(forecast) AS forecast_gmv,
  sum(actual) AS actual_gmv, sum(abs(forecast - actual)) AS abs_error,
  abs_error / nullif(actual_gmv, 0) AS error_rate,
  (forecast_gmv - actual_gmv) / nullif(actual_gmv, 0) AS bias
FROM compared
GROUP BY brand, months_ahead
