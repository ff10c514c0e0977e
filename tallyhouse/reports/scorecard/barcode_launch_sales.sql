WITH lines AS (
  FROM order_goods
  WHERE dt = '2021-03-31' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_type = 1
),
quarter AS (
  SELECT bar_code, max(brand_id) AS brand_id,
    (SELECT min(o.created_at) FROM lines o WHERE o.bar_code = l.bar_code) AS gtm_date,
    sum(gmv) AS gmv
  FROM lines l
  WHERE created_at::DATE BETWEEN '2021-01-01' AND '2021-03-31'
  GROUP BY bar_code
)
SELECT *, coalesce(gtm_date >= '2021-01-01', false) AS is_new_product FROM quarter
