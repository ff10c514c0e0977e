WITH lines AS (
  SELECT *,
    date_trunc('month', created_at) AS month,
    rank() OVER (PARTITION BY id_code ORDER BY created_at) = 1 AS opens,
    rank() OVER (PARTITION BY id_code, bar_code ORDER BY created_at) = 1 AS opens_barcode,
    rank() OVER (PARTITION BY order_id ORDER BY order_goods_amount DESC NULLS FIRST) = 1 AS tops
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_id NOT IN (7, 130)
  QUALIFY brand_type = 1
),
marked AS (
  SELECT *,
    bool_or(opens_barcode) OVER (PARTITION BY id_code, bar_code, month) AS by_first_buyer,
    EXISTS (FROM lines o WHERE o.id_code = l.id_code AND o.bar_code = l.bar_code
      AND o.month = l.month + INTERVAL 1 MONTH) AS rebuys,
    EXISTS (FROM lines o WHERE o.id_code = l.id_code AND o.bar_code = l.bar_code
      AND o.month = l.month - INTERVAL 1 MONTH) AS is_rebuy,
    EXISTS (FROM lines o WHERE o.id_code = l.id_code
      AND o.month = l.month + INTERVAL 1 MONTH) AS stays
  FROM lines l
),
rebought AS (
  SELECT month - INTERVAL 1 MONTH AS month, bar_code, sum(gmv) AS rp_gmv,
    count(DISTINCT (id_code, order_id)) AS rp_order_cnt, sum(count_coll)::BIGINT AS rp_quantity,
    sum(order_goods_amount) AS rp_paid_amount
  FROM marked WHERE is_rebuy GROUP BY ALL
),
newcomers AS (SELECT month, count(DISTINCT id_code) AS members FROM lines WHERE opens GROUP BY ALL)
SELECT
  strftime(month, '%Y-%m') AS stat_date,
  strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS rp_month,
  bar_code,
  sum(gmv) AS gmv,
  count(DISTINCT [id_code]) AS buyer_cnt,
  count(DISTINCT (id_code, order_id)) AS order_cnt,
  sum(count_coll)::BIGINT AS quantity,
  sum(order_goods_amount) AS paid_amount,
  sum(CASE is_buy_refund_same_month WHEN 'Y' THEN gmv ELSE 0 END) AS refund_gmv,
  sum(CASE WHEN by_first_buyer THEN gmv ELSE 0 END) AS first_byr_gmv,
  count(DISTINCT [id_code]) FILTER (opens_barcode) AS first_byr_cnt,
  count(DISTINCT [id_code]) FILTER (opens) AS platform_first_byr_cnt,
  count(DISTINCT [id_code]) FILTER (opens AND tops) AS platform_new_led_cnt,
  count(DISTINCT id_code) FILTER (stays) AS platform_rp_buyer_cnt,
  any_value(rp_gmv) AS rp_gmv,
  count(DISTINCT id_code) FILTER (rebuys) AS rp_buyer_cnt,
  any_value(rp_order_cnt) AS rp_order_cnt,
  any_value(rp_quantity) AS rp_quantity,
  any_value(rp_paid_amount) AS rp_paid_amount,
  rp_buyer_cnt / buyer_cnt AS rp_rate,
  any_value(members) AS platform_new_buyers
FROM marked LEFT JOIN rebought USING (month, bar_code) LEFT JOIN newcomers USING (month)
WHERE month >= '2020-01-01'
GROUP BY month, bar_code
