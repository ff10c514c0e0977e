SELECT left(dt, 7) AS date, brand_id, pene_type AS level, user_count, payment_user_count, pene_rate
FROM penetration_stats
WHERE src = 'brand' AND dt >= '2019-01-01'
QUALIFY dt = max(dt) OVER (PARTITION BY left(dt, 7))
