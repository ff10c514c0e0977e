WITH items AS (
  SELECT DISTINCT order_id, bar_code
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND bar_code != ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY bar_code) AS orders FROM items),
pairs AS (
  SELECT a.bar_code, b.bar_code AS partner_code, count(*) AS pair_orders,
    a.orders AS barcode_orders, b.orders AS partner_orders
  FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.bar_code != b.bar_code
  GROUP BY ALL
  HAVING pair_orders >= 2
)
SELECT bar_code,
  (row_number() OVER (PARTITION BY bar_code ORDER BY pair_orders DESC, partner_code))::INT
    AS partner_rank,
  partner_code, pair_orders, barcode_orders, partner_orders,
  pair_orders / barcode_orders AS confidence,
  confidence / (partner_orders / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM pairs
QUALIFY partner_rank <= 10
