WITH members AS (
  SELECT id_code, dt AS date, if(is_sharer = 1, 'sharer', 'buyer') AS is_sharer, sharer_level,
    CASE user_area WHEN '澳新区' THEN 'ANZ' WHEN '中国区' THEN 'CN' ELSE 'Other' END AS user_region
  FROM seller_topic
),
changes AS (
  SELECT *, strftime(audit_at, '%Y-%m-%d') AS date
  FROM level_applications
  WHERE dt = '2021-04-14' AND audit_status = 1 AND audit_at >= '2020-01-01'
)
SELECT date, is_sharer, sharer_level, user_region, applay_level AS level_post,
  old_level AS level_pre, change_type AS level_change_type, count(*) AS reseller_count
FROM changes LEFT JOIN members USING (id_code, date)
GROUP BY ALL
