SELECT dt AS date, member_level AS level, if(is_sharer = 1, 'sharer', 'buyer') AS is_sharer,
  sharer_level,
  CASE user_area WHEN '澳新区' THEN 'ANZ' WHEN '中国区' THEN 'CN' ELSE 'Other' END AS user_region,
  count(*) AS reseller_count
FROM seller_topic
WHERE dt >= '2020-01-01'
GROUP BY ALL
