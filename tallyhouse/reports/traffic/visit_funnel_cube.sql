WITH visits AS (
  SELECT left(dt, 7) AS month, user_id, event_type,
    try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS number,
    CASE WHEN number > 0 THEN number ELSE -1 END AS brand,
    coalesce(platform, 'unknown') AS device, coalesce(login_type, 'unknown') AS login,
    coalesce(member_level, -1) AS tier
  FROM track_events
  WHERE src = 'goods' AND dt >= '2020-01-01' AND user_id IS NOT NULL
)
SELECT month, coalesce(brand, 0) AS brand_id, coalesce(device, 'all') AS platform,
  coalesce(login, 'all') AS login_type, coalesce(tier, 99) AS level,
  count(DISTINCT user_id) AS user_cnt,
  count(DISTINCT user_id) FILTER (event_type = 'Browse') AS goods_uv,
  count(DISTINCT user_id) FILTER (event_type = 'AddCart') AS addcart_user_cnt,
  count(DISTINCT user_id) FILTER (event_type = 'AddBuy') AS addbuy_user_cnt,
  count(DISTINCT user_id) FILTER (event_type = 'BuyNow') AS buynow_user_cnt,
  count(DISTINCT user_id) FILTER (event_type = 'PaySuc') AS pay_suc_cnt
FROM visits
GROUP BY month, CUBE (brand, device, login, tier)
