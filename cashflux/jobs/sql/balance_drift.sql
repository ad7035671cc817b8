-- Balances drift per (product, currency) between 2026-04-30 and 2026-05-04, default thresholds.
WITH g AS (
  SELECT product, currency,
         coalesce(sum(CASE WHEN as_of = DATE '2026-04-30' THEN principal END), 0) AS p_principal,
         coalesce(sum(CASE WHEN as_of = DATE '2026-05-04' THEN principal END), 0) AS c_principal,
         coalesce(sum(CASE WHEN as_of = DATE '2026-04-30' THEN interest END), 0) AS p_interest,
         coalesce(sum(CASE WHEN as_of = DATE '2026-05-04' THEN interest END), 0) AS c_interest,
         count(CASE WHEN as_of = DATE '2026-04-30' AND principal IS NOT NULL THEN 1 END) AS p_count,
         count(CASE WHEN as_of = DATE '2026-05-04' AND principal IS NOT NULL THEN 1 END) AS c_count
  FROM balances WHERE as_of IN (DATE '2026-04-30', DATE '2026-05-04') GROUP BY product, currency
), m AS (
  SELECT product, currency, 'principal' AS metric, p_principal AS previous, c_principal AS current FROM g
  UNION ALL SELECT product, currency, 'interest', p_interest, c_interest FROM g
  UNION ALL SELECT product, currency, 'count', CAST(p_count AS DOUBLE), CAST(c_count AS DOUBLE) FROM g
), p AS (
  SELECT *, CASE WHEN previous = 0 THEN CASE WHEN current <> previous THEN 100.0 ELSE 0.0 END
                 ELSE (current - previous) / previous * 100 END AS pct,
         CASE WHEN metric = 'count' THEN 20 ELSE 15 END AS critical
  FROM m
)
SELECT product, currency, metric, previous, current, pct,
       CASE WHEN abs(pct) >= critical THEN 'CRITICAL' WHEN abs(pct) >= 5 THEN 'WARNING' ELSE 'OK' END AS level
FROM p
