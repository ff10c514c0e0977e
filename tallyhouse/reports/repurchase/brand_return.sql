WITH buyers AS (
  SELECT user_id, brand_id, date_trunc('month', created_at) AS month,
    min(level_by_order_new) AS level
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1 AND user_id IS NOT NULL AND brand_id IS NOT NULL
  GROUP BY ALL
),
past AS (
  SELECT now, user_id, brand_id, max(month) AS last_month,
    last(level ORDER BY month) AS level_by_order
  FROM buyers
  JOIN generate_series(DATE '2020-01-01', DATE '2021-04-01', INTERVAL 1 MONTH) months(now)
    ON month < now
  GROUP BY ALL
),
pool AS (
  SELECT *, unnest([1, 3, 6, 12]) AS cycle,
    EXISTS (FROM buyers b WHERE b.user_id = p.user_id AND b.month = p.now
      AND b.brand_id = p.brand_id) AS back,
    EXISTS (FROM buyers b WHERE b.user_id = p.user_id AND b.month = p.now) AS back_at_all
  FROM past p
)
SELECT strftime(now, '%Y-%m') AS date, level_by_order, brand_id, cycle,
  count(*) AS user_pool,
  count(*) FILTER (back) AS ret_user_cnt,
  ret_user_cnt / user_pool AS ret_rate,
  count(*) FILTER (back_at_all) AS ret_user_cnt_all,
  ret_user_cnt_all / user_pool AS ret_rate_all
FROM pool
WHERE last_month < now - to_months(cycle)
GROUP BY now, level_by_order, brand_id, cycle
