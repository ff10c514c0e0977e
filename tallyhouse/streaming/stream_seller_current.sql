SELECT id_code, member_level, is_sharer, sharer_level, user_area,
  min(dt) OVER member AS first_dt, dt AS last_dt, max(member_level) OVER member AS top_level
FROM seller_topic
WINDOW member AS (PARTITION BY id_code)
QUALIFY dt = max(dt) OVER member
