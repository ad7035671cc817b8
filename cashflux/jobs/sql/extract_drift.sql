-- Installment drift per (system, product) between 2026-04-30 and 2026-05-04.
WITH c AS ({{clean_installments}}),
g AS (
  SELECT system, product,
         coalesce(sum(CASE WHEN as_of = DATE '2026-04-30' THEN principal END), 0) AS p_principal,
         coalesce(sum(CASE WHEN as_of = DATE '2026-05-04' THEN principal END), 0) AS c_principal,
         coalesce(sum(CASE WHEN as_of = DATE '2026-04-30' THEN interest END), 0) AS p_interest,
         coalesce(sum(CASE WHEN as_of = DATE '2026-05-04' THEN interest END), 0) AS c_interest,
         count(CASE WHEN as_of = DATE '2026-04-30' AND principal IS NOT NULL THEN 1 END) AS p_count,
         count(CASE WHEN as_of = DATE '2026-05-04' AND principal IS NOT NULL THEN 1 END) AS c_count
  FROM c WHERE as_of IN (DATE '2026-04-30', DATE '2026-05-04') GROUP BY system, product
), m AS (
  SELECT system, product, 'principal' AS metric, p_principal AS previous, c_principal AS current FROM g
  UNION ALL SELECT system, product, 'interest', p_interest, c_interest FROM g
  UNION ALL SELECT system, product, 'count', CAST(p_count AS DOUBLE), CAST(c_count AS DOUBLE) FROM g
)
SELECT system, product, metric, previous, current,
       CASE WHEN previous = 0 THEN CASE WHEN current <> previous THEN 100.0 ELSE 0.0 END
            ELSE (current - previous) / previous * 100 END AS pct
FROM m
