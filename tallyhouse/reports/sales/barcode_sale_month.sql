SELECT dt AS month_date, is_new_buy AS is_month_new_buy, level_by_order, goods_type, brand_id,
  barcode, pmt_gmv AS gmv, pmt_refund_goods_amount AS refund_gmv, pmt_user_cnt AS user_cnt,
  pmt_order_cnt AS order_cnt, pmt_goods_cnt_coll AS quantity, pct AS acs, pupo AS aco
FROM trade_stats
WHERE src = 'barcode_month' AND brand_type = 1 AND dt >= '2020-01'
  AND order_env = 0 AND order_platform = 0 AND pmt_gmv > 0 AND goods_type <> 2
