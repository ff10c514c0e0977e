WITH RECURSIVE uplines AS (
  SELECT id_code, last(grow_or_sup_id_code_bo ORDER BY created_at, order_goods_id) AS upline
  FROM order_goods
  WHERE dt = '2021-04-14' AND grow_or_sup_id_code_bo <> id_code
  GROUP BY id_code
),
walks AS (
  SELECT id_code AS member, [id_code, upline] AS path FROM uplines
  UNION ALL
  SELECT member, list_append(path, upline)
  FROM walks JOIN uplines ON id_code = path[-1]
  WHERE NOT list_contains(path, upline)
),
purchases AS (
  SELECT id_code AS member, sum(gmv) AS gmv
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
  GROUP BY id_code
)
SELECT path[-1] AS id_code, count(*) FILTER (len(path) = 2) AS direct_cnt, count(*) AS team_size,
  max(len(path) - 1)::INT AS team_depth, coalesce(sum(gmv), 0) AS team_gmv
FROM walks LEFT JOIN purchases USING (member)
GROUP BY ALL
