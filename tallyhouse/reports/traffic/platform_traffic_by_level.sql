SELECT dt AS date, platform, if(member_level = 99, 0, member_level)::VARCHAR AS level,
  user_cnt AS uv, goods_uv, addcart_user_cnt, addbuy_user_cnt, buynow_user_cnt, pay_suc_cnt
FROM visit_stats
WHERE src = 'platform_level'
