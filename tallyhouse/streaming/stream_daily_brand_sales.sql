WITH newest AS (
  SELECT DISTINCT ON (order_goods_id) *, created_at::DATE AS stat_date
  FROM order_goods
  ORDER BY order_goods_id, dt DESC
),
days AS (
  SELECT brand_id, stat_date, coalesce(sum(gmv), 0) AS gmv,
    coalesce(sum(count_coll), 0)::BIGINT AS quantity, count(DISTINCT order_id) AS order_cnt,
    count(DISTINCT user_id) AS buyer_cnt
  FROM newest
  WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N' AND brand_id <> 130
    AND created_at >= '2021-01-01'
  GROUP BY ALL
)
SELECT *,
  sum(gmv) OVER (PARTITION BY brand_id, date_trunc('month', stat_date) ORDER BY stat_date)
    AS gmv_mtd
FROM days
