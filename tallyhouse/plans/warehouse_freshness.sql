WITH newest(table_name, src, period) AS (
  SELECT 'order_goods', NULL, max(dt) FROM order_goods
  UNION ALL SELECT 'track_events', src, max(dt) FROM track_events GROUP BY src
  UNION ALL SELECT 'aftersale_tickets', NULL, max(dt) FROM aftersale_tickets
  UNION ALL SELECT 'seller_topic', NULL, max(dt) FROM seller_topic
  UNION ALL SELECT 'level_applications', NULL, max(dt) FROM level_applications
  UNION ALL SELECT 'trade_stats', src, max(dt) FROM trade_stats GROUP BY src
  UNION ALL SELECT 'penetration_stats', src, max(dt) FROM penetration_stats GROUP BY src
  UNION ALL SELECT 'visit_stats', src, max(dt) FROM visit_stats GROUP BY src
  UNION ALL SELECT 'goods_sku', NULL, max(dt) FROM goods_sku
  UNION ALL SELECT 'brand_dim', NULL, max(dt) FROM brand_dim
  UNION ALL SELECT 'plan_figures', src, max(dt) FROM plan_figures GROUP BY src
),
shared(table_name, sources) AS (
  VALUES ('track_events', ['goods', 'platform']),
    ('trade_stats', ['barcode_day', 'barcode_month', 'brand_month', 'platform_month']),
    ('penetration_stats', ['sku', 'brand']),
    ('visit_stats', ['brand', 'platform_level', 'platform_login']),
    ('plan_figures', ['forecast'])
),
expected AS (
  SELECT table_name, unnest(sources) AS src FROM shared
  UNION ALL SELECT table_name, src FROM newest WHERE src IS NULL
)
SELECT e.table_name, e.src,
  CASE WHEN e.table_name = 'visit_stats' THEN 'daily, two days late'
    WHEN e.src LIKE '%month' OR e.src = 'forecast' THEN 'monthly' ELSE 'daily' END AS cadence,
  CASE cadence WHEN 'daily' THEN '2021-04-14' WHEN 'monthly' THEN '2021-04-01'
    ELSE '2021-04-12' END::DATE AS due_day,
  left(period || '-01', 10)::DATE AS last_day,
  if(last_day > due_day, 0, due_day - last_day)::INT AS days_behind,
  coalesce(last_day < due_day, true) AS is_late
FROM expected e
LEFT JOIN newest n ON e.table_name = n.table_name AND e.src IS NOT DISTINCT FROM n.src
