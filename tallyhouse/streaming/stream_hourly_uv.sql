WITH visits AS (
  SELECT event_id, user_id, date_trunc('hour', event_time) AS hour_start,
    unnest([b.brand_id, 0]) AS brand
  FROM track_events e
  LEFT JOIN (FROM brand_dim WHERE dt = '2021-04-14') b
    ON b.brand_id = try_cast(regexp_extract(e.brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
  WHERE src = 'goods' AND e.brand_id IS NOT NULL AND event_time >= '2020-01-01'
)
SELECT hour_start, brand AS brand_id, count(DISTINCT user_id) AS uv,
  count(DISTINCT event_id) AS event_cnt
FROM visits
GROUP BY ALL
