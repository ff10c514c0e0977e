WITH lines AS (
  SELECT user_id, brand_id, order_id, gmv, date_trunc('month', created_at) AS month
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND user_id IS NOT NULL AND brand_id IS NOT NULL
),
horizons AS (
  SELECT *, unnest([1, 3, 6, 12]) AS span,
    unnest(['monthly', 'quaterly', 'half-yearly', 'yearly']) AS rp_type
  FROM (SELECT DISTINCT user_id, brand_id, month FROM lines WHERE month >= '2020-01-01')
)
SELECT strftime(h.month, '%Y-%m') AS month_code, rp_type, h.brand_id,
  count(DISTINCT h.user_id) AS payment_user_count,
  count(DISTINCT l.user_id) AS rp_user_count,
  rp_user_count / payment_user_count AS rp_rate,
  count(DISTINCT (l.user_id, l.order_id, l.month)) FILTER (l.user_id IS NOT NULL) AS rp_order_count,
  rp_order_count / nullif(rp_user_count, 0) AS rp_order_per,
  coalesce(sum(l.gmv), 0) AS rp_gmv,
  rp_gmv / nullif(rp_user_count, 0) AS rp_gmv_per
FROM horizons h
LEFT JOIN lines l ON l.user_id = h.user_id AND l.brand_id = h.brand_id
  AND l.month > h.month AND l.month <= h.month + to_months(span)
GROUP BY h.month, rp_type, h.brand_id
