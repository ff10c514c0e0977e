WITH lines AS (
  SELECT *, strftime(created_at, '%Y-%m') AS month, grow_or_sup_id_code_bo AS sharer
  FROM order_goods
  ANTI JOIN (FROM brand_dim WHERE brand_type_desc <> '自有品牌') USING (brand_id, dt)
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND share_income IS NOT NULL AND grow_or_sup_id_code_bo IS NOT NULL AND brand_id IS NOT NULL
),
cells AS (
  SELECT month, brand_id, goods_type, count(DISTINCT sharer) AS active,
    count(DISTINCT user_id) AS buyers, coalesce(sum(gmv), 0) AS amount,
    count(DISTINCT order_id) AS orders, sum(share_income) AS income,
    (SELECT count(DISTINCT o.sharer) FROM lines o WHERE o.brand_id = l.brand_id
      AND o.goods_type IS NOT DISTINCT FROM l.goods_type AND o.month <= l.month) AS so_far
  FROM lines l
  GROUP BY month, brand_id, goods_type
)
SELECT month, brand_id, goods_type AS sale_goods_type, so_far AS total_sharer,
  active AS active_sharer, buyers AS success_shared, amount AS success_shared_gmv,
  orders AS success_shared_ords, active / so_far AS active_sharer_ratio,
  buyers / active AS avg_success_shared, income AS sharer_income,
  income / active AS sharer_avg_income
FROM cells
