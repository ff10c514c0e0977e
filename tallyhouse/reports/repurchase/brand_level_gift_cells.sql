WITH lines AS (
  SELECT *,
    date_trunc('month', created_at) AS month,
    rank() OVER (PARTITION BY id_code ORDER BY created_at) = 1 AS opens,
    rank() OVER (PARTITION BY id_code, brand_id ORDER BY created_at) = 1 AS opens_brand,
    rank() OVER (PARTITION BY order_id ORDER BY order_goods_amount DESC NULLS FIRST) = 1 AS tops
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND brand_id NOT IN (7, 130)
),
pooled AS (
  FROM lines
  UNION ALL
  SELECT * REPLACE (0 AS brand_id, opens AS opens_brand, true AS tops) FROM lines
),
marked AS (
  SELECT *,
    min(level_by_order_new) OVER unit AS lowest_level,
    min(list_position([3, 2, 5, 4, 1], upgrade_gift_type)) OVER unit AS best_gift,
    bool_or(opens) OVER unit AS unit_opens,
    bool_or(opens_brand) OVER unit AS unit_opens_brand,
    bool_or(opens AND tops) OVER unit AS unit_leads,
    EXISTS (FROM lines o WHERE o.id_code = l.id_code
      AND o.month = l.month + INTERVAL 1 MONTH) AS stays,
    EXISTS (FROM pooled o WHERE o.id_code = l.id_code AND o.brand_id = l.brand_id
      AND o.month = l.month + INTERVAL 1 MONTH) AS rebuys
  FROM pooled l
  WINDOW unit AS (PARTITION BY id_code, brand_id, month)
)
SELECT
  strftime(month, '%Y-%m') AS stat_date,
  strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS rp_month,
  brand_id,
  lowest_level AS level_by_order,
  coalesce([3, 2, 5, 4, 1][best_gift], 0) AS upgrade_gift_type,
  unit_opens::INT AS is_first_order,
  unit_opens_brand::INT AS is_first_brand_order,
  unit_leads::INT AS is_first_brand_order_strict,
  stays::INT AS platform_re_purchase,
  rebuys::INT AS re_purchase,
  sum(gmv) AS gmv,
  count(DISTINCT [id_code]) AS buyer_cnt,
  count(DISTINCT (id_code, order_id)) AS order_cnt,
  sum(count_coll)::BIGINT AS quantity,
  sum(order_goods_amount) AS paid_amount,
  sum(CASE is_buy_refund_same_month WHEN 'Y' THEN gmv ELSE 0 END) AS refund_gmv
FROM marked
WHERE month >= '2019-12-01'
GROUP BY ALL
