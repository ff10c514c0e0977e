SELECT dt AS date, platform,
  CASE login_type WHEN 'all' THEN '0' WHEN '0' THEN '2' ELSE login_type END AS is_new,
  user_cnt AS user_visit_cnt, goods_uv AS goods_user_visit_uv,
  addcart_user_cnt, addbuy_user_cnt, buynow_user_cnt, pay_suc_cnt
FROM visit_stats
WHERE src = 'platform_login'
