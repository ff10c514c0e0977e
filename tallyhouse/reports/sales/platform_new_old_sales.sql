SELECT dt AS month_date, is_new_buy AS is_new, level_by_order, goods_type, pmt_gmv AS gmv,
  pmt_refund_goods_amount AS refund_gmv, pmt_user_cnt AS user_cnt, pmt_order_cnt AS order_cnt,
  pmt_goods_cnt_coll AS quantity
FROM trade_stats
WHERE src = 'platform_month' AND dt >= '2020-01'
  AND order_env = 0 AND order_platform = 0 AND pmt_gmv > 0 AND goods_type <> 2
