-- The known columns of the sales forecast.
SELECT brand_id,
  coalesce(sum(gmv) FILTER (strftime(created_at, '%Y-%m') = '2021-02'), 0) AS last_month_gmv,
  coalesce(sum(gmv) FILTER (strftime(created_at, '%Y-%m') = '2021-03'), 0) AS actual_gmv
FROM order_goods
WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
  AND brand_type = 1 AND brand_id IS NOT NULL
GROUP BY brand_id
HAVING min(created_at) < '2021-03-01'
