-- The exact counts that the visitor sketches estimate.
WITH by_unit AS (
  SELECT dt, src, user_id, unnest(['year', 'month', 'day']) AS unit,
    try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand
  FROM track_events
  WHERE dt >= '2020-01-01' AND user_id IS NOT NULL
),
by_level AS (
  SELECT *,
    unnest(CASE src WHEN 'goods' THEN ['brand', 'brand group'] ELSE ['all brands'] END) AS level
  FROM by_unit
  WHERE src = 'platform' OR src = 'goods' AND brand IS NOT NULL
)
SELECT unit AS date_dim_level, level AS prod_dim_level,
  date_trunc(unit, dt::DATE)::DATE AS period_start,
  CASE WHEN level = 'brand' THEN brand END AS brand_id,
  count(DISTINCT user_id) AS uv
FROM by_level
GROUP BY ALL
