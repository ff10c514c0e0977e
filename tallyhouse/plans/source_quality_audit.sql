WITH faults AS (
  SELECT dt,
    row_number() OVER (PARTITION BY dt, order_goods_id) > 1 AS repeated_line,
    user_id IS NULL OR id_code IS NULL AS no_buyer,
    coalesce(bar_code, '') = '' AS no_barcode,
    coalesce(is_free_goods, '') NOT IN ('Y', 'N') OR coalesce(is_zero_amount, '') NOT IN ('Y', 'N')
      AS bad_flag,
    coalesce(gmv, -1) < 0 OR coalesce(order_goods_amount, -1) < 0 AS bad_amount,
    created_at::DATE > dt::DATE AS after_snapshot,
    sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM goods_sku WHERE dt = '2021-04-14')
      AS unknown_sku,
    brand_id IS NOT NULL
      AND brand_id NOT IN (SELECT brand_id FROM brand_dim WHERE dt = '2021-04-14')
      AS unknown_brand,
    id_code IS NOT NULL AND id_code NOT IN (SELECT id_code FROM seller_topic s WHERE s.dt = o.dt)
      AS unknown_member
  FROM order_goods o
)
SELECT dt, check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (dt)) INTO NAME check_name VALUE failed)
GROUP BY ALL
