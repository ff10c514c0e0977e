WITH newest AS (
  SELECT DISTINCT ON (apply_id) * FROM level_applications ORDER BY apply_id, dt DESC
),
located AS (
  SELECT audit_at::DATE AS audit_day, change_type, (
    SELECT arg_max(
      CASE user_area WHEN '澳新区' THEN 'ANZ' WHEN '中国区' THEN 'CN' ELSE 'Other' END, s.dt)
    FROM seller_topic s WHERE s.id_code = a.id_code AND s.dt::DATE <= a.audit_at::DATE
  ) AS user_region
  FROM newest a
  WHERE audit_status = 1 AND audit_at >= '2020-01-01'
)
SELECT audit_day, user_region,
  count(*) FILTER (change_type = 0) AS registrations,
  count(*) FILTER (change_type IS NULL OR change_type NOT IN (0, 5)) AS upgrades,
  count(*) FILTER (change_type = 5) AS downgrades
FROM located
GROUP BY ALL
