WITH skus AS (FROM goods_sku WHERE dt = '2021-04-14'),
variants AS (
  SELECT DISTINCT * EXCLUDE (sku_id, dt, bar_code, del_flag, is_watched)
    REPLACE (coalesce(cate_name, 'Unsorted') AS cate_name)
  FROM skus
  WHERE brand_type = 1
)
SELECT strftime(paid_at, '%Y-%m') AS stat_date, v.cate_level1_id, v.cate_level1_name, v.cate_id,
  v.cate_name, v.brand_id, v.brand_name, v.brand_type,
  coalesce(t.gd_cate_level1_name, 'Others') AS gd_cate_level1_name,
  count(*) AS ticket_count,
  count(DISTINCT (order_sn, s.sku_id, v.goods_name, v.goods_name_en)) FILTER (order_sn IS NOT NULL)
    AS order_count,
  sum(tickets_goods_count)::BIGINT AS tickets_goods_count
FROM aftersale_tickets t
JOIN skus s ON s.sku_id = t.tickets_goods_sku_id
JOIN variants v ON v.spu_id = s.spu_id
WHERE t.dt = (SELECT max(dt) FROM aftersale_tickets) AND t.dt >= '2021-04-12'
  AND paid_at >= '2020-06-01'
GROUP BY ALL
