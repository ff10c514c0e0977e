SELECT t.dt AS date, strftime(t.dt::DATE, '%G-W%V') AS week, t.brand_id, t.brand_name, barcode,
  goods_name AS product, goods_name_en AS product_en, goods_type_desc AS goods_type,
  level_by_order_desc AS level,
  CASE is_new_buy WHEN 1 THEN 'New' ELSE 'Repurchase' END AS customer_type,
  pmt_gmv AS gmv, pmt_goods_cnt_coll AS unit_sold, pmt_user_cnt AS customer_cnt,
  pmt_order_cnt AS order_cnt, pmt_goods_cnt_coll AS sku_cnt,
  pct AS acs, pupo AS aco, pupg AS aus, pot AS aov, pgt AS agv
FROM trade_stats t JOIN goods_sku s ON s.bar_code = t.barcode
WHERE s.dt = '2021-04-14' AND del_flag = 0 AND is_watched = 'Y'
  AND src = 'barcode_day' AND t.dt >= '2021-01-01' AND t.brand_type = 1
  AND order_platform = 0 AND order_env = 0 AND t.goods_type <> 2
  AND 0 NOT IN (t.brand_id, is_new_buy, level_by_order, t.goods_type)
