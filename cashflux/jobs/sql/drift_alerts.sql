-- Installment drift graded with default thresholds and principal overrides per system.
WITH d AS ({{extract_drift}}),
th AS (
  SELECT *,
    CASE WHEN metric = 'principal' AND system = 'DAP' THEN 5 WHEN metric = 'principal' AND system = 'DAPM' THEN 30
         WHEN metric = 'principal' AND system = 'BONOS' THEN 5 WHEN metric = 'principal' AND system = 'CCT' THEN 10
         WHEN metric = 'count' THEN 20 ELSE 15 END AS critical,
    CASE WHEN metric = 'principal' AND system = 'DAP' THEN 2 WHEN metric = 'principal' AND system = 'DAPM' THEN 10
         WHEN metric = 'principal' AND system = 'BONOS' THEN 1 WHEN metric = 'principal' AND system = 'CCT' THEN 3
         ELSE 5 END AS warning
  FROM d
)
SELECT system, product, metric, pct,
       CASE WHEN abs(pct) >= critical THEN 'CRITICAL' WHEN abs(pct) >= warning THEN 'WARNING' ELSE 'OK' END AS level
FROM th
