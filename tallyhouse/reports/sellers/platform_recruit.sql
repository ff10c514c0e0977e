WITH entries AS (
  SELECT applay_level AS level, date_trunc('month', min(audit_at)) AS entered
  FROM level_applications
  WHERE dt = '2021-04-14' AND audit_status = 1 AND id_code IS NOT NULL AND applay_level IS NOT NULL
  GROUP BY id_code, applay_level
),
memberships AS (
  SELECT *, unnest(generate_series(entered, TIMESTAMP '2021-04-01', INTERVAL 1 MONTH)) AS month
  FROM entries
)
SELECT strftime(month, '%Y-%m') AS date, level,
  count(*) FILTER (entered = month) AS mtd_new_member_cnt, count(*) AS cumulative_member_cnt
FROM memberships
GROUP BY ALL
