WITH RECURSIVE lines AS (
  SELECT *, grow_or_sup_id_code_bo AS seller FROM order_goods WHERE dt = '2021-04-14'
),
uplines AS (
  SELECT id_code, last(seller ORDER BY created_at, order_goods_id) AS upline_code
  FROM lines WHERE seller <> id_code GROUP BY id_code
),
walks AS (
  SELECT DISTINCT member AS id_code, [member] AS path
  FROM (SELECT unnest([id_code, seller]) AS member FROM lines) WHERE member IS NOT NULL
  UNION ALL
  SELECT w.id_code, list_append(path, upline_code)
  FROM walks w JOIN uplines u ON u.id_code = path[-1]
  WHERE NOT list_contains(path, upline_code)
),
ends AS (SELECT id_code, arg_max(path, len(path)) AS path FROM walks GROUP BY id_code)
SELECT e.id_code, own.upline_code,
  CASE WHEN onward.id_code IS NULL THEN path[-1] END AS root_code,
  CASE WHEN onward.id_code IS NULL THEN len(path) - 1 END::INT AS depth,
  CASE WHEN onward.id_code IS NULL THEN 'rooted'
    WHEN onward.upline_code = e.id_code THEN 'in_loop' ELSE 'below_loop' END AS status
FROM ends e
LEFT JOIN uplines own ON own.id_code = e.id_code
LEFT JOIN uplines onward ON onward.id_code = path[-1]
