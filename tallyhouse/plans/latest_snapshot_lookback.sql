WITH runs AS (
  SELECT run_at::DATE AS run_day,
    (SELECT max(dt) FROM aftersale_tickets WHERE run_at::DATE - dt::DATE BETWEEN 1 AND 3)
      AS snapshot_dt
  FROM generate_series(DATE '2021-04-10', DATE '2021-04-18', INTERVAL 1 DAY) days(run_at)
)
SELECT run_day, snapshot_dt, (run_day - snapshot_dt::DATE)::INT AS age_days,
  count(dt) AS row_count, count(DISTINCT ticket_id) AS ticket_cnt
FROM runs LEFT JOIN aftersale_tickets ON dt = snapshot_dt
GROUP BY ALL
