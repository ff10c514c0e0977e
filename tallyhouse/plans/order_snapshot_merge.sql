WITH old AS (SELECT DISTINCT * EXCLUDE (dt) FROM order_goods WHERE dt = '2021-03-31'),
new AS (SELECT DISTINCT * EXCLUDE (dt) FROM order_goods WHERE dt = '2021-04-14'),
cells AS (
  UNPIVOT (
    SELECT order_goods_id, COLUMNS(* EXCLUDE (order_goods_id))::VARCHAR
    FROM (FROM old UNION ALL FROM new)
  ) ON COLUMNS(* EXCLUDE (order_goods_id)) INTO NAME name VALUE content
),
one_sided AS (
  SELECT DISTINCT order_goods_id, name
  FROM cells GROUP BY order_goods_id, name, content HAVING count(*) = 1
)
SELECT order_goods_id,
  CASE WHEN old.created_at IS NULL THEN 'insert' WHEN new.created_at IS NULL THEN 'delete'
    ELSE 'update' END AS action,
  string_agg(name, ',' ORDER BY name) FILTER (old.created_at IS NOT NULL
    AND new.created_at IS NOT NULL) AS changed_columns,
  old.gmv AS old_gmv, new.gmv AS new_gmv
FROM one_sided LEFT JOIN old USING (order_goods_id) LEFT JOIN new USING (order_goods_id)
GROUP BY ALL
