SELECT dt AS date, brand_id, is_new_buy AS is_new, goods_type AS goods_type_id, level_by_order,
  pmt_gmv AS gmv, pmt_refund_goods_amount AS refund_gmv, pmt_goods_cnt_coll AS unit_sold,
  pmt_user_cnt AS customer_cnt, pmt_order_cnt AS order_cnt, pmt_goods_cnt AS sku_cnt
FROM trade_stats
WHERE src = 'brand_month' AND brand_type = 1 AND dt >= '2020-01'
  AND order_env = 0 AND order_platform = 0 AND pmt_gmv > 0 AND goods_type <> 2
