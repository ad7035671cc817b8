-- Unmatched rows and mismatching pairs of engine and legacy flows for mora_consumo at 2026-04-30:
-- rows with equal keys pair by occurrence (principal, then interest, nulls first); the first
-- 5,000 left_only, 5,000 right_only and 20,000 mismatch rows in key and occurrence order.
WITH legacy AS ({{conform_legacy_flows}}),
l AS (
  SELECT nullif(regexp_replace(product, '^[ \t]+|[ \t]+$', '', 'g'), '') AS product,
         nullif(regexp_replace(subproduct, '^[ \t]+|[ \t]+$', '', 'g'), '') AS subproduct,
         nullif(regexp_replace(currency, '^[ \t]+|[ \t]+$', '', 'g'), '') AS currency,
         due_date, installment_no, principal, interest
  FROM flow_history WHERE model = 'mora_consumo' AND as_of = DATE '2026-04-30'
),
r AS (
  SELECT product, subproduct, currency, due_date, installment_no, principal, interest
  FROM legacy WHERE model = 'mora_consumo' AND as_of = DATE '2026-04-30'
),
ln AS (
  SELECT *, row_number() OVER (PARTITION BY product, subproduct, currency, due_date, installment_no
                               ORDER BY principal NULLS FIRST, interest NULLS FIRST) AS occurrence
  FROM l
),
rn AS (
  SELECT *, row_number() OVER (PARTITION BY product, subproduct, currency, due_date, installment_no
                               ORDER BY principal NULLS FIRST, interest NULLS FIRST) AS occurrence
  FROM r
),
paired AS (
  SELECT CASE WHEN rn.occurrence IS NULL THEN 'left_only'
              WHEN ln.occurrence IS NULL THEN 'right_only'
              WHEN abs(coalesce(ln.principal, 0) - coalesce(rn.principal, 0)) > 0.005
                OR abs(coalesce(ln.interest, 0) - coalesce(rn.interest, 0)) > 0.005 THEN 'mismatch'
              ELSE 'match' END AS kind,
         coalesce(ln.product, rn.product) AS product,
         coalesce(ln.subproduct, rn.subproduct) AS subproduct,
         coalesce(ln.currency, rn.currency) AS currency,
         coalesce(ln.due_date, rn.due_date) AS due_date,
         coalesce(ln.installment_no, rn.installment_no) AS installment_no,
         CAST(coalesce(ln.occurrence, rn.occurrence) AS INTEGER) AS occurrence,
         ln.principal AS left_principal, rn.principal AS right_principal,
         ln.interest AS left_interest, rn.interest AS right_interest
  FROM ln FULL OUTER JOIN rn
    ON ln.product IS NOT DISTINCT FROM rn.product AND ln.subproduct IS NOT DISTINCT FROM rn.subproduct
   AND ln.currency IS NOT DISTINCT FROM rn.currency AND ln.due_date IS NOT DISTINCT FROM rn.due_date
   AND ln.installment_no IS NOT DISTINCT FROM rn.installment_no AND ln.occurrence = rn.occurrence
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY product NULLS FIRST, subproduct NULLS FIRST,
                               currency NULLS FIRST, due_date NULLS FIRST, installment_no NULLS FIRST,
                               occurrence) AS pos
  FROM paired WHERE kind <> 'match'
)
SELECT kind, product, subproduct, currency, due_date, installment_no, occurrence,
       left_principal, right_principal, left_interest, right_interest
FROM ranked
WHERE (kind = 'left_only' AND pos <= 5000) OR (kind = 'right_only' AND pos <= 5000)
   OR (kind = 'mismatch' AND pos <= 20000)
