WITH lines AS (
  SELECT *, date_trunc('month', created_at) AS month
  FROM order_goods
  WHERE dt = '2021-03-31' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1
),
quarter AS (FROM lines WHERE month BETWEEN '2021-01-01' AND '2021-03-01'),
barcodes AS (
  SELECT max(brand_id) AS brand, sum(gmv) AS sold,
    NOT EXISTS (FROM lines o WHERE o.bar_code = q.bar_code AND o.month < '2021-01-01') AS is_new
  FROM quarter q WHERE bar_code IS NOT NULL GROUP BY bar_code
),
visits AS (
  SELECT user_id, try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand
  FROM track_events
  WHERE src = 'goods' AND event_type = 'Browse' AND dt BETWEEN '2021-01-01' AND '2021-03-31'
),
shares AS (
  SELECT brand_id AS brand, avg(EXISTS (
    FROM lines o WHERE o.user_id = b.user_id AND o.brand_id = b.brand_id
      AND date_diff('month', b.month, o.month) BETWEEN 1 AND 3
  )::INT) AS share
  FROM (SELECT DISTINCT brand_id, user_id, month FROM lines WHERE user_id IS NOT NULL) b
  WHERE month BETWEEN '2020-10-01' AND '2020-12-01'
  GROUP BY brand_id, month
),
forecasts AS (
  SELECT gmv AS wanted,
    try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand
  FROM plan_figures
  WHERE src = 'forecast' AND predict_time > dt
  QUALIFY predict_time = min(predict_time) OVER (PARTITION BY dt)
    AND predict_time BETWEEN '2021-01-01' AND '2021-03-31'
),
brands AS (
  SELECT brand_id AS id, sum(gmv) AS gmv, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (is_first_order = 'Y') AS new_buyers,
    (SELECT count(DISTINCT v.user_id) FROM visits v WHERE brand = brand_id GROUP BY brand) AS uv
  FROM quarter GROUP BY brand_id
)
SELECT id AS brand_id,
  (SELECT count(*) FROM barcodes WHERE brand = id) AS sku_all,
  (sign(gmv) * ((abs(gmv) * 200 + buyers)::HUGEINT // nullif(2 * buyers, 0)) * 0.01)::DECIMAL(28, 2)
    AS acs,
  uv,
  (SELECT sum(wanted) FROM forecasts WHERE brand = id) AS gmv_forecast,
  gmv,
  (SELECT max(pene_rate) FROM penetration_stats p
   WHERE src = 'brand' AND dt = '2021-03-31' AND pene_type = 0 AND p.brand_id = id) AS penetration,
  (SELECT avg(share) FROM shares WHERE brand = id) AS repurchase,
  buyers AS buyer_count,
  new_buyers AS buyer_count_new,
  buyers / nullif(uv, 0) AS conversion_rate,
  (SELECT nullif(count(*), 0) FROM barcodes WHERE brand = id AND is_new) AS sku_npd,
  (SELECT nullif(count(*), 0) FROM barcodes WHERE brand = id AND is_new AND sold > 1e7)
    AS sku_npd_10m,
  (SELECT nullif(count(*), 0) FROM barcodes WHERE brand = id AND sold >= 1e9) AS sku_1b,
  (SELECT nullif(count(*), 0) FROM barcodes WHERE brand = id AND sold >= 5e8 AND sold < 1e9)
    AS sku_500m,
  (SELECT nullif(count(*), 0) FROM barcodes WHERE brand = id AND sold >= 1e8 AND sold < 5e8)
    AS sku_100m,
  (SELECT nullif(count(*), 0) FROM barcodes WHERE brand = id AND sold >= 1e7 AND sold < 1e8)
    AS sku_10m
FROM brands
