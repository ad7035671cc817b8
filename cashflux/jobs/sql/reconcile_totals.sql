-- Engine against legacy sums of principal and interest for mora_consumo at 2026-04-30.
WITH legacy AS ({{conform_legacy_flows}}),
l AS (SELECT principal, interest FROM flow_history WHERE model = 'mora_consumo' AND as_of = DATE '2026-04-30'),
r AS (SELECT principal, interest FROM legacy WHERE model = 'mora_consumo' AND as_of = DATE '2026-04-30'),
s AS (
  SELECT 'principal' AS measure, (SELECT coalesce(sum(principal), 0) FROM l) AS left_sum,
         (SELECT coalesce(sum(principal), 0) FROM r) AS right_sum
  UNION ALL
  SELECT 'interest', (SELECT coalesce(sum(interest), 0) FROM l), (SELECT coalesce(sum(interest), 0) FROM r)
)
SELECT measure, left_sum, right_sum, left_sum - right_sum AS diff,
       CASE WHEN right_sum <> 0 THEN (left_sum - right_sum) / right_sum * 100 END AS pct
FROM s
