SELECT DISTINCT dt AS date, bar_code, pene_type AS level, user_count AS total_user_cnt,
  payment_user_count AS user_reach, pene_rate
FROM penetration_stats
WHERE src = 'sku' AND dt::DATE = last_day(dt::DATE) AND bar_code <> '' AND pene_rate > 0
