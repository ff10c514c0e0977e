WITH by_unit AS (
  SELECT e.*, b.brand_id AS known_brand, unnest(['year', 'month', 'day', 'hour']) AS unit
  FROM track_events e
  LEFT JOIN (FROM brand_dim WHERE dt = '2021-04-14') b
    ON b.brand_id = try_cast(regexp_extract(e.brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
  WHERE e.dt >= '2020-01-01' AND (src = 'platform' OR src = 'goods' AND e.brand_id IS NOT NULL)
),
by_level AS (
  SELECT *,
    unnest(CASE src WHEN 'goods' THEN ['brand', 'brand group'] ELSE ['all brands'] END) AS level,
    CASE WHEN src = 'platform' AND unit <> 'hour' THEN dt::TIMESTAMP ELSE event_time END AS moment
  FROM by_unit
)
SELECT unit AS date_dim_level, level AS prod_dim_level,
  strftime(date_trunc(unit, moment), '%Y-%m-%d %H:%M') AS datetime,
  CASE WHEN level = 'brand' THEN known_brand END AS brand_id,
  count(DISTINCT user_id) AS uv
FROM by_level
WHERE CASE
  WHEN unit = 'hour' AND level = 'brand' THEN moment >= '2021-04-12'
  WHEN unit = 'hour' THEN moment >= '2021-04-05'
  WHEN unit = 'day' AND level = 'brand group' THEN moment >= '2020-01-01'
  ELSE true END
GROUP BY ALL
