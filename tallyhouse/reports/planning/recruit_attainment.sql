WITH entries AS (
  SELECT id_code, applay_level AS level, strftime(min(audit_at), '%Y-%m') AS month
  FROM level_applications
  WHERE dt = '2021-04-14' AND audit_status = 1
  GROUP BY id_code, applay_level
),
targets AS (
  SELECT plan_month AS month, unnest([2, 3, 4, 5]) AS level,
    unnest([primary_person, vvip_person, middle_person, high_person]) AS wanted
  FROM plan_figures
  WHERE src = 'member_target' AND plan_month <= '2021-04'
)
SELECT month, level, max(wanted) AS target_cnt, count(DISTINCT id_code) AS new_member_cnt,
  new_member_cnt / nullif(target_cnt, 0) AS attainment
FROM targets LEFT JOIN entries USING (month, level)
GROUP BY month, level
