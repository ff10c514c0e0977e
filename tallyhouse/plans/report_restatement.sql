WITH cells AS (
  SELECT dt, strftime(created_at, '%Y-%m') AS stat_date, brand_id, coalesce(sum(gmv), 0) AS gmv,
    count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS orders
  FROM order_goods
  WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND brand_id IS NOT NULL
  GROUP BY ALL
)
SELECT stat_date, brand_id,
  CASE WHEN old.dt IS NULL THEN 'insert' WHEN new.dt IS NULL THEN 'delete' ELSE 'update' END
    AS action,
  old.gmv AS old_gmv, new.gmv AS new_gmv, old.buyers AS old_buyer_cnt, new.buyers AS new_buyer_cnt,
  old.orders AS old_order_cnt, new.orders AS new_order_cnt
FROM (FROM cells WHERE dt = '2021-03-31') old
FULL JOIN (FROM cells WHERE dt = '2021-04-14') new USING (stat_date, brand_id)
WHERE (old.gmv, old.buyers, old.orders) IS DISTINCT FROM (new.gmv, new.buyers, new.orders)
