WITH purchases AS (
  SELECT DISTINCT brand_id, user_id, created_at::DATE AS day
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND user_id IS NOT NULL AND brand_id IS NOT NULL
),
later_days AS (
  SELECT *, unnest(generate_series(day, DATE '2021-04-14', INTERVAL 1 DAY))::DATE AS stat_date
  FROM purchases
),
counts AS (
  SELECT stat_date, brand_id, count(DISTINCT user_id) AS ever,
    count(DISTINCT user_id) FILTER (stat_date - day < 30) AS recent
  FROM later_days
  GROUP BY stat_date, ROLLUP (brand_id)
)
SELECT stat_date, brand.brand_id, brand.ever AS buyers_to_date, brand.recent AS buyers_30d,
  shop.ever AS shop_buyers_to_date, shop.recent AS shop_buyers_30d,
  brand.ever / shop.ever AS reach_to_date, brand.recent / nullif(shop.recent, 0) AS reach_30d
FROM counts brand JOIN counts shop USING (stat_date)
WHERE brand.brand_id IS NOT NULL AND shop.brand_id IS NULL
