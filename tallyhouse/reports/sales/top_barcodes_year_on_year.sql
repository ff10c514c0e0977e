WITH barcodes AS (
  SELECT brand_id, bar_code,
    sum(gmv) FILTER (created_at::DATE BETWEEN '2021-01-01' AND '2021-04-14') AS gmv_ytd,
    coalesce(sum(gmv) FILTER (created_at::DATE BETWEEN '2020-01-01' AND '2020-04-14'), 0)
      AS gmv_last_ytd
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_id <> 130 AND bar_code <> ''
  GROUP BY ALL
)
SELECT brand_id,
  row_number() OVER (PARTITION BY brand_id ORDER BY gmv_ytd DESC, bar_code)::INT AS sales_rank,
  bar_code, gmv_ytd, gmv_last_ytd,
  gmv_ytd / sum(gmv_ytd) OVER (PARTITION BY brand_id) AS brand_share,
  CASE WHEN gmv_last_ytd > 0 THEN (gmv_ytd - gmv_last_ytd) / gmv_last_ytd END AS growth
FROM barcodes
WHERE gmv_ytd > 0
QUALIFY sales_rank <= 10
