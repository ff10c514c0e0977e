WITH lines AS (
  SELECT created_at::DATE AS day, user_id, order_id, gmv
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_id <> 130
),
seen AS (
  SELECT *, day >= date_trunc('month', run_at) AS in_month
  FROM generate_series(DATE '2020-01-01', DATE '2021-04-15', INTERVAL 1 DAY) runs(run_at)
  LEFT JOIN lines ON day >= date_trunc('year', run_at) AND day < run_at
)
SELECT run_at::DATE AS run_day,
  coalesce(sum(gmv), 0) AS gmv_ytd,
  count(DISTINCT user_id) AS buyer_cnt_ytd,
  count(DISTINCT order_id) AS order_cnt_ytd,
  coalesce(sum(gmv) FILTER (in_month), 0) AS gmv_mtd,
  count(DISTINCT user_id) FILTER (in_month) AS buyer_cnt_mtd,
  count(DISTINCT order_id) FILTER (in_month) AS order_cnt_mtd
FROM seen
GROUP BY run_at
