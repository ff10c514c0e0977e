WITH lines AS (
  SELECT *, min(created_at) OVER (PARTITION BY id_code) AS started
  FROM order_goods
  WHERE dt = '2021-04-14' AND paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
    AND id_code IS NOT NULL
  QUALIFY started < '2020-10-17'
),
entries AS (
  SELECT DISTINCT id_code, bar_code
  FROM lines
  WHERE created_at = started
  QUALIFY order_goods_amount = max(order_goods_amount) OVER (PARTITION BY id_code)
    AND bar_code IS NOT NULL
),
later AS (FROM lines WHERE created_at > started AND created_at <= started + INTERVAL 180 DAY)
SELECT e.bar_code,
  count(DISTINCT e.id_code) AS new_buyers,
  count(DISTINCT l.id_code) AS returned_buyers,
  coalesce(sum(l.gmv), 0) AS later_gmv,
  returned_buyers / new_buyers AS return_rate,
  later_gmv / new_buyers AS gmv_per_new_buyer
FROM entries e LEFT JOIN later l ON l.id_code = e.id_code
GROUP BY e.bar_code
