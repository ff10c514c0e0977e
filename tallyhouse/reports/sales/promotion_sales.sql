WITH campaigns AS (
  SELECT activity_id, brand_id AS scope, start_time,
    least(end_time, TIMESTAMP '2021-04-15') AS until
  FROM promo_activities
  WHERE start_time < until
),
covered AS (
  SELECT activity_id, created_at >= start_time AS during, gmv AS amount, order_id, user_id
  FROM campaigns
  JOIN order_goods ON created_at >= start_time - (until - start_time) AND created_at < until
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND (scope IS NULL OR scope = brand_id)
)
SELECT activity_id,
  coalesce(sum(amount) FILTER (during), 0) AS gmv,
  count(DISTINCT order_id) FILTER (during) AS order_cnt,
  count(DISTINCT user_id) FILTER (during) AS buyer_cnt,
  coalesce(sum(amount) FILTER (NOT during), 0) AS baseline_gmv,
  CASE WHEN baseline_gmv > 0 THEN gmv / baseline_gmv END AS lift
FROM campaigns LEFT JOIN covered USING (activity_id)
GROUP BY activity_id
