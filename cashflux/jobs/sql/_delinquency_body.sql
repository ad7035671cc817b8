-- Shared body of the delinquency queries; expects CTEs loans(segment, due_date, principal, interest),
-- segs(segment) and doc(content), with the process date 2026-05-04.
mat AS (
  SELECT json_extract_string(r, '$[0]') AS segment, TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE) AS d,
         TRY_CAST(json_extract_string(r, '$[2]') AS DOUBLE) AS j, TRY_CAST(json_extract_string(r, '$[3]') AS DOUBLE) AS w
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.matriz_mora.data[*]')) AS t(r)
), rec AS (
  SELECT json_extract_string(r, '$[0]') AS segment, CAST(TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE) AS INTEGER) AS day,
         TRY_CAST(json_extract_string(r, '$[2]') AS DOUBLE) AS rate
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.recupero.data[*]')) AS t(r)
), fac AS (
  SELECT json_extract_string(r, '$[0]') AS segment, TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE) AS g
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.factor.data[*]')) AS t(r)
), b AS (
  SELECT segment, date_diff('day', DATE '2026-05-04', due_date) AS off,
         coalesce(principal, 0) AS k, coalesce(interest, 0) AS i
  FROM loans WHERE due_date IS NOT NULL
), agg AS (
  SELECT segment, CASE WHEN off BETWEEN 1 AND 366 THEN off WHEN off > 366 THEN 367
                       WHEN off BETWEEN -180 AND -1 THEN 0 END AS bucket, sum(k) AS k, sum(i) AS i
  FROM b GROUP BY 1, 2
), spread AS (
  SELECT a.segment, CAST(m.j AS INTEGER) AS day, sum(a.k * m.w) AS mk, sum(a.i * m.w) AS mi
  FROM agg a JOIN mat m ON a.segment = m.segment AND a.bucket = m.d
  WHERE a.bucket BETWEEN 1 AND 366 AND m.j BETWEEN 1 AND 366 AND NOT isnan(m.w)
  GROUP BY 1, 2
), modelled AS (
  SELECT segment, day, mk, mi FROM spread
  UNION ALL SELECT segment, 367, k, i FROM agg WHERE bucket = 367
), od AS (SELECT segment, k AS ok, i AS oi FROM agg WHERE bucket = 0),
cal AS (SELECT segment, CAST(unnest(range(1, 368)) AS INTEGER) AS day FROM segs),
rates AS (SELECT segment, day, max(CASE WHEN isnan(rate) THEN NULL ELSE rate END) AS rate FROM rec GROUP BY 1, 2),
g AS (SELECT segment, max(CASE WHEN isnan(g) THEN NULL ELSE g END) AS g FROM fac GROUP BY 1)
SELECT DATE '2026-05-04' AS as_of, c.segment, c.day, CAST(DATE '2026-05-04' + c.day AS DATE) AS flow_date,
       coalesce(g.g, 0) * coalesce(mo.mk, 0) + coalesce(r.rate, 0) * coalesce(od.ok, 0) AS principal,
       coalesce(g.g, 0) * coalesce(mo.mi, 0) + coalesce(r.rate, 0) * coalesce(od.oi, 0) AS interest
FROM cal c
LEFT JOIN modelled mo ON mo.segment = c.segment AND mo.day = c.day
LEFT JOIN rates r ON r.segment = c.segment AND r.day = c.day
LEFT JOIN od ON od.segment = c.segment
LEFT JOIN g ON g.segment = c.segment
