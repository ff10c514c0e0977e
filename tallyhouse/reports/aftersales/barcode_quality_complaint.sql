SELECT goods_bar_code AS bar_code, strftime(paid_at, '%Y-%m') AS stat_date,
  coalesce(gd_cate_level1_name, 'Others') AS gd_cate_level1_name,
  coalesce(gd_cate_level4_name, 'Others') AS gd_cate_level4_name,
  count(*) AS ticket_count, count(DISTINCT order_sn) AS order_count,
  sum(tickets_goods_count)::BIGINT AS tickets_goods_count
FROM aftersale_tickets
WHERE dt = '2021-04-14' AND paid_at >= '2020-06-01' AND brand_type = 1 AND gd_cate_level1_id = 557
GROUP BY ALL
