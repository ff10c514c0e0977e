WITH buyers AS (
  SELECT user_id, brand_id, date_trunc('month', created_at) AS month,
    min(level_by_order_new) AS level
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND user_id IS NOT NULL AND brand_id IS NOT NULL
  GROUP BY ALL
),
waits AS (
  SELECT *, unnest([level, 0]) AS level_by_order,
    (SELECT min(date_diff('month', b.month, o.month)) FROM buyers o
     WHERE o.user_id = b.user_id AND o.brand_id = b.brand_id AND o.month > b.month) AS wait
  FROM buyers b
)
SELECT strftime(month, '%Y-%m') AS date, brand_id, level_by_order,
  count(*) AS user_cnt,
  count(*) FILTER (wait <= 1) AS m_rep_user_cnt,
  count(*) FILTER (wait <= 3) AS q_rep_user_cnt,
  count(*) FILTER (wait <= 6) AS hy_rep_user_cnt,
  count(*) FILTER (wait <= 12) AS y_rep_user_cnt,
  m_rep_user_cnt / user_cnt AS m_rep_rate,
  q_rep_user_cnt / user_cnt AS q_rep_rate,
  hy_rep_user_cnt / user_cnt AS hy_rep_rate,
  y_rep_user_cnt / user_cnt AS y_rep_rate
FROM waits
GROUP BY month, brand_id, level_by_order
