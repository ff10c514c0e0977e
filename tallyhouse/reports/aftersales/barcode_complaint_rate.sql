WITH lines AS (
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND paid_at >= '2020-06-01' AND bar_code <> ''
)
SELECT bar_code, strftime(l.paid_at, '%Y-%m') AS stat_date,
  count(DISTINCT order_id) AS order_cnt,
  count(DISTINCT order_sn) AS complaint_order_cnt,
  count(DISTINCT order_sn) FILTER (gd_cate_level1_id = 557) AS quality_order_cnt,
  count(DISTINCT ticket_id) AS ticket_cnt,
  complaint_order_cnt / order_cnt AS complaint_rate,
  quality_order_cnt / order_cnt AS quality_rate
FROM lines l
LEFT JOIN aftersale_tickets t ON t.dt = l.dt AND order_sn = order_id AND goods_bar_code = bar_code
GROUP BY bar_code, stat_date
