WITH lines AS (
  SELECT *, strftime(created_at, '%Y-%m') AS month, coalesce(brand_id, -1) AS brand,
    coalesce(goods_type, -1) AS goods, coalesce(level_by_order_new, -1) AS level,
    coalesce(order_platform, -1) AS platform,
    CASE is_first_order WHEN 'Y' THEN 1 ELSE 2 END AS newness
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND created_at >= '2020-01-01'
)
SELECT month, coalesce(brand, 0) AS brand_id, coalesce(goods, 0) AS goods_type,
  coalesce(level, 0) AS level_by_order, coalesce(platform, 0) AS order_platform,
  coalesce(newness, 0) AS is_new_buy,
  coalesce(sum(gmv), 0) AS gmv,
  coalesce(sum(gmv) FILTER (is_buy_refund_same_month = 'Y'), 0) AS refund_gmv,
  coalesce(sum(count_coll), 0)::BIGINT AS quantity,
  count(DISTINCT user_id) AS user_cnt,
  count(DISTINCT order_id) AS order_cnt,
  coalesce(sum(gmv), 0) / nullif(user_cnt, 0) AS acs
FROM lines
GROUP BY month, CUBE (brand, goods, level, platform, newness)
