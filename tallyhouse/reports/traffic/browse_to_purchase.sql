WITH lines AS (
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
),
visits AS (
  SELECT event_id, user_id, event_time,
    try_cast(regexp_extract(brand_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS brand
  FROM track_events
  WHERE src = 'goods' AND event_type = 'Browse' AND user_id IS NOT NULL AND brand IS NOT NULL
    AND event_time::DATE BETWEEN '2020-01-01' AND '2021-04-14'
),
marked AS (
  SELECT *, EXISTS (
    FROM lines l WHERE l.user_id = v.user_id AND l.brand_id = v.brand
      AND l.created_at BETWEEN v.event_time AND v.event_time + INTERVAL 168 HOUR
  ) AS converts
  FROM visits v
)
SELECT strftime(event_time, '%Y-%m') AS month, brand AS brand_id,
  count(DISTINCT event_id) AS visit_cnt,
  count(DISTINCT event_id) FILTER (converts) AS converted_visit_cnt,
  count(DISTINCT user_id) AS uv,
  count(DISTINCT user_id) FILTER (converts) AS converted_uv,
  converted_uv / uv AS conversion_rate
FROM marked
GROUP BY month, brand
