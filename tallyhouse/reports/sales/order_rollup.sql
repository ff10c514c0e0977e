WITH first_payments AS (
  SELECT dt, user_id, min(paid_at)::DATE AS first_paid FROM order_goods GROUP BY ALL
),
lines AS (
  SELECT o.*,
    CASE user_area WHEN '澳新区' THEN 'ANZ' WHEN '中国区' THEN 'CN' ELSE 'Other' END AS user_region,
    if(first_paid < created_at::DATE, 'Old User', 'New User') AS is_new_buyer,
    unnest(['day', 'month', 'year']) AS unit
  FROM order_goods o JOIN seller_topic USING (id_code, dt) JOIN first_payments USING (user_id, dt)
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND created_at >= '2020-01-01' AND user_id IS NOT NULL
),
levelled AS (SELECT *, unnest(['brand', 'brand group', 'all brands']) AS level FROM lines)
SELECT unit AS date_dim_level, level AS prod_dim_level,
  strftime(date_trunc(unit, created_at), '%Y-%m-%d') AS date,
  CASE WHEN level = 'brand' THEN brand_id ELSE 0 END AS brand_id,
  CASE WHEN level = 'all brands' AND unit <> 'month' THEN 0 ELSE brand_type END AS brand_type,
  is_new_buyer, user_region,
  max(CASE WHEN level = 'brand' THEN brand_name WHEN level = 'all brands' THEN '(all brands)'
    WHEN brand_type = 1 THEN 'Own Brands' WHEN brand_type = 2 THEN 'Allied Brands'
    ELSE 'Other Brands' END) AS brand_name,
  sum(gmv) FILTER (unit = 'day' AND level = 'brand') AS gmv,
  count(DISTINCT user_id) AS buyer_count,
  count(DISTINCT grow_or_sup_id_code_bo) AS seller_count
FROM levelled
GROUP BY ALL
