WITH arrivals AS (SELECT DISTINCT ON (event_id) * FROM track_events ORDER BY event_id, dt),
marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
  FROM arrivals
  WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2019-01-01' AND dt::DATE
  WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS visit
  FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
  min(platform) FILTER (opens) AS platform, count(*) AS event_cnt,
  count(DISTINCT bar_code) FILTER (event_type = 'Browse') AS barcode_cnt,
  count(*) FILTER (event_type = 'PaySuc') > 0 AS is_paid
FROM numbered
GROUP BY user_id, visit
