WITH closings AS (
  SELECT id_code, member_level, date_trunc('month', dt::DATE) AS period, true AS present
  FROM seller_topic
  WHERE dt::DATE = last_day(dt::DATE)
),
openings AS (SELECT * REPLACE (period + INTERVAL 1 MONTH AS period) FROM closings),
spans AS (
  SELECT id_code, min(dt::DATE) AS since, max(dt::DATE) AS till FROM seller_topic GROUP BY id_code
)
SELECT strftime(period, '%Y-%m') AS month,
  CASE WHEN o.present IS NULL THEN if(since < period, 'returned', 'joined')
    WHEN c.present IS NULL THEN if(till > last_day(period), 'absent', 'left')
    WHEN c.member_level IS NULL OR o.member_level IS NULL THEN 'unknown'
    WHEN c.member_level > o.member_level THEN 'rose'
    WHEN c.member_level < o.member_level THEN 'fell' ELSE 'stayed' END AS move,
  o.member_level AS level_pre, c.member_level AS level_post, count(*) AS member_cnt
FROM openings o FULL JOIN closings c USING (id_code, period) JOIN spans USING (id_code)
WHERE period IN (SELECT period FROM openings INTERSECT SELECT period FROM closings)
GROUP BY ALL
