-- Shared body of the prepayment queries; expects CTEs loans(segment, due_date, principal, interest),
-- doc(content), cfg(snap_day, cap) and smm(segment, period, smm), with the process date 2026-05-04.
snapped AS (
  SELECT segment,
         CASE WHEN due_date < DATE '2026-05-04' OR (year(due_date) = 2026 AND month(due_date) = 5)
              THEN CAST(DATE '2026-05-04' + 1 AS DATE)
              ELSE make_date(year(due_date), month(due_date), (SELECT snap_day FROM cfg)) END AS fd,
         coalesce(principal, 0) AS k, coalesce(interest, 0) AS i
  FROM loans WHERE due_date IS NOT NULL
), per_date AS (SELECT segment, fd, sum(k) AS k, sum(i) AS i FROM snapped GROUP BY 1, 2),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY segment ORDER BY fd) AS p FROM per_date),
folded AS (
  SELECT segment, CAST(least(p, (SELECT cap FROM cfg)) AS INTEGER) AS period, min(fd) AS flow_date,
         sum(k) AS k, sum(i) AS i
  FROM ranked GROUP BY 1, 2
), scen AS (
  SELECT json_extract_string(r, '$[0]') AS scenario, TRY_CAST(json_extract_string(r, '$[2]') AS DOUBLE) AS phi
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.escenarios.data[*]')) AS t(r)
), applied AS (
  SELECT f.segment, s.scenario, f.period, f.flow_date, f.k, f.i, least(1.0, s.phi * m.smm) AS rate
  FROM folded f CROSS JOIN scen s LEFT JOIN smm m ON m.segment = f.segment AND m.period = f.period
), windows AS (
  SELECT *,
    coalesce(product(1 - rate) OVER (PARTITION BY segment, scenario ORDER BY period
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS surv,
    coalesce(sum(k) OVER (PARTITION BY segment, scenario ORDER BY period
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0.0) AS rem
  FROM applied
)
SELECT DATE '2026-05-04' AS as_of, segment, scenario, period, flow_date,
       surv * (k + rate * rem) AS principal, greatest(0.0, i * surv) AS interest
FROM windows
