WITH runs AS (
  SELECT *,
    row_number() OVER (PARTITION BY id_code ORDER BY dt) - row_number() OVER (
      PARTITION BY id_code, member_level, is_sharer, sharer_level, user_area ORDER BY dt
    ) AS run
  FROM seller_topic
)
SELECT id_code, min(dt)::DATE AS valid_from,
  lead(min(dt)) OVER (PARTITION BY id_code ORDER BY min(dt))::DATE AS valid_to,
  max(dt)::DATE AS last_seen, member_level, is_sharer, sharer_level, user_area,
  count(*) AS snapshot_cnt
FROM runs
GROUP BY id_code, member_level, is_sharer, sharer_level, user_area, run
