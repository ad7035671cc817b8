-- Engine against legacy sums per product and currency for mora_consumo at 2026-04-30.
WITH legacy AS ({{conform_legacy_flows}}),
u AS (
  SELECT product, currency, principal, interest, 'L' AS side FROM flow_history
  WHERE model = 'mora_consumo' AND as_of = DATE '2026-04-30'
  UNION ALL
  SELECT product, currency, principal, interest, 'R' FROM legacy WHERE model = 'mora_consumo' AND as_of = DATE '2026-04-30'
), g AS (
  SELECT product, currency,
         coalesce(sum(CASE WHEN side = 'L' THEN principal END), 0) AS lp, coalesce(sum(CASE WHEN side = 'R' THEN principal END), 0) AS rp,
         coalesce(sum(CASE WHEN side = 'L' THEN interest END), 0) AS li, coalesce(sum(CASE WHEN side = 'R' THEN interest END), 0) AS ri
  FROM u GROUP BY product, currency
), m AS (
  SELECT product, currency, 'principal' AS measure, lp AS left_sum, rp AS right_sum FROM g
  UNION ALL SELECT product, currency, 'interest', li, ri FROM g
)
SELECT product, currency, measure, left_sum, right_sum, left_sum - right_sum AS diff,
       CASE WHEN right_sum <> 0 THEN (left_sum - right_sum) / right_sum * 100 END AS pct
FROM m
