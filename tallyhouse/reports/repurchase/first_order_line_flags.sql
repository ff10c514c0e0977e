SELECT order_goods_id, order_id, id_code,
  (rank() OVER by_buyer = 1)::INT AS is_first_order,
  (rank() OVER (PARTITION BY id_code, brand_id ORDER BY created_at) = 1)::INT
    AS is_first_brand_order,
  (rank() OVER (PARTITION BY id_code, bar_code ORDER BY created_at) = 1)::INT
    AS is_first_barcode_order,
  (rank() OVER by_buyer = 1 AND rank() OVER by_amount = 1)::INT AS is_leading
FROM order_goods
WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
  AND brand_id NOT IN (7, 130)
WINDOW by_buyer AS (PARTITION BY id_code ORDER BY created_at),
  by_amount AS (PARTITION BY order_id ORDER BY order_goods_amount DESC NULLS FIRST)
