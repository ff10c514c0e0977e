WITH members AS (
  SELECT DISTINCT id_code, dt, unnest([member_level, 0]) AS pene_type
  FROM seller_topic
  WHERE dt::DATE = last_day(dt::DATE)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY dt, pene_type) AS user_count FROM members),
lines AS (
  SELECT id_code, brand_id, created_at
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_id IS NOT NULL
)
SELECT dt, brand_id, pene_type, user_count, count(DISTINCT id_code) AS payment_user_count,
  payment_user_count / user_count AS pene_rate
FROM sized JOIN lines USING (id_code)
WHERE created_at::DATE <= dt::DATE
GROUP BY dt, brand_id, pene_type, user_count
