SELECT dt AS date, platform AS platform_type,
  CASE login_type WHEN 'all' THEN '0' WHEN '0' THEN '2' ELSE login_type END AS is_new,
  if(member_level = 99, 0, member_level) AS level, brand_id,
  user_cnt, goods_uv, addcart_user_cnt, addbuy_user_cnt, buynow_user_cnt, pay_suc_cnt
FROM visit_stats
SEMI JOIN (FROM brand_dim WHERE dt = '2021-04-14' AND brand_type_desc = '自有品牌') USING (brand_name)
WHERE src = 'brand'
