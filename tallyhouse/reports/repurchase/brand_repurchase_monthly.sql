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
    EXISTS (FROM pooled o WHERE o.id_code = l.id_code AND o.brand_id = l.brand_id
      AND o.month = l.month + INTERVAL 1 MONTH) AS rebuys,
    EXISTS (FROM pooled o WHERE o.id_code = l.id_code AND o.brand_id = l.brand_id
      AND o.month = l.month - INTERVAL 1 MONTH) AS is_rebuy,
    EXISTS (FROM lines o WHERE o.id_code = l.id_code
      AND o.month = l.month + INTERVAL 1 MONTH) AS stays
  FROM pooled l
),
rebought AS (
  SELECT month - INTERVAL 1 MONTH AS month, brand_id, sum(gmv) AS rp_gmv,
    count(DISTINCT (id_code, order_id)) AS rp_order_cnt, sum(count_coll)::BIGINT AS rp_quantity,
    sum(order_goods_amount) AS rp_paid_amount
  FROM marked WHERE is_rebuy GROUP BY ALL
)
SELECT
  strftime(month, '%Y-%m') AS stat_date,
  strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS rp_month,
  brand_id,
  sum(gmv) AS gmv,
  count(DISTINCT [id_code]) AS buyer_cnt,
  count(DISTINCT (id_code, order_id)) AS order_cnt,
  sum(count_coll)::BIGINT AS quantity,
  sum(order_goods_amount) AS paid_amount,
  sum(CASE is_buy_refund_same_month WHEN 'Y' THEN gmv ELSE 0 END) AS refund_gmv,
  count(DISTINCT [id_code]) FILTER (opens_brand) AS first_byr_cnt,
  count(DISTINCT [id_code]) FILTER (opens) AS platform_first_byr_cnt,
  count(DISTINCT [id_code]) FILTER (opens AND tops) AS platform_new_led_cnt,
  any_value(rp_gmv) AS rp_gmv,
  count(DISTINCT id_code) FILTER (rebuys) AS rp_buyer_cnt,
  any_value(rp_order_cnt) AS rp_order_cnt,
  any_value(rp_quantity) AS rp_quantity,
  any_value(rp_paid_amount) AS rp_paid_amount,
  count(DISTINCT id_code) FILTER (stays) AS platform_rp_buyer_cnt,
  count(DISTINCT id_code) FILTER (rebuys AND opens_brand) AS brd_new_rp_buyer_cnt,
  rp_buyer_cnt / buyer_cnt AS rp_rate,
  platform_rp_buyer_cnt / buyer_cnt AS platform_rp_rate
FROM marked LEFT JOIN rebought USING (month, brand_id)
WHERE month >= '2019-12-01'
GROUP BY month, brand_id
