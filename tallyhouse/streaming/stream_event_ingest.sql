WITH landed AS (
  SELECT DISTINCT ON (event_id) *,
    CASE WHEN event_time::DATE BETWEEN '2019-01-01' AND dt::DATE THEN event_time::DATE END
      AS event_day
  FROM track_events
  ORDER BY event_id, dt
)
SELECT src, event_day, count(*) AS event_cnt, count(*) FILTER (dt::DATE > event_day) AS late_cnt,
  count(DISTINCT user_id) AS user_cnt
FROM landed
GROUP BY ALL
