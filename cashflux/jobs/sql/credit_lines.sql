-- Credit-line run-off over 1096 days split by sign, plus the drawdown schedule, for 2026-05-04.
WITH doc AS (SELECT content FROM param_docs WHERE model = 'lc' AND version_date <= DATE '2026-05-04'
             ORDER BY version_date DESC, doc_id DESC LIMIT 1),
p AS (
  SELECT json_extract_string(r, '$[0]') AS name, TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE) AS v
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.parametros.data[*]')) AS t(r)
), k AS (
  SELECT max(CASE WHEN name = 'gamma1' THEN v END) AS g1, max(CASE WHEN name = 'delta1' THEN v END) AS d1,
         max(CASE WHEN name = 'gamma2' THEN v END) AS g2, max(CASE WHEN name = 'delta2' THEN v END) AS d2,
         greatest(0.0, max(CASE WHEN name = 'lambda' THEN v END)
                       + 1.6448536269514722 * max(CASE WHEN name = 'sigma' THEN v END)) AS kappa
  FROM p
), b AS (
  SELECT coalesce(sum(coalesce(principal, 0) + coalesce(interest, 0)), 0) AS b0 FROM balances
  WHERE as_of = DATE '2026-05-04' AND subproduct = 'LINEA DE CREDITO' AND currency = 'CLP'
), days AS (SELECT CAST(unnest(range(0, 1097)) AS INTEGER) AS i),
seasonal AS (
  SELECT i, CAST(DATE '2026-05-04' + i AS DATE) AS x,
         (day(CAST(DATE '2026-05-04' + i AS DATE)) - 1.0) / (day(last_day(CAST(DATE '2026-05-04' + i AS DATE))) - 1.0) AS mu
  FROM days
), bal AS (
  SELECT s.i, b.b0 * exp(k.g1 * cos(2 * pi() * s.mu) + k.d1 * sin(2 * pi() * s.mu)
                         + k.g2 * cos(4 * pi() * s.mu) + k.d2 * sin(4 * pi() * s.mu)) AS a, k.kappa, b.b0
  FROM seasonal s, k, b
), balance AS (
  SELECT i, b0 * a / (SELECT a FROM bal WHERE i = 0) * exp(-kappa * i) AS bi FROM bal
), flows AS (
  SELECT cur.i AS day, CASE WHEN cur.i <= 1095 THEN prev.bi - cur.bi ELSE prev.bi END AS flow
  FROM balance cur JOIN balance prev ON prev.i = cur.i - 1
  WHERE cur.i >= 1
)
SELECT DATE '2026-05-04' AS as_of, 'model' AS kind, day, CAST(DATE '2026-05-04' + day AS DATE) AS flow_date,
       CASE WHEN flow >= 0 THEN 'ACT' ELSE 'PAS' END AS side, abs(flow) AS amount
FROM flows
UNION ALL
SELECT DATE '2026-05-04', 'drawdown', CAST(TRY_CAST(json_extract_string(r, '$[0]') AS DOUBLE) AS INTEGER),
       CAST(DATE '2026-05-04' + CAST(TRY_CAST(json_extract_string(r, '$[0]') AS DOUBLE) AS INTEGER) AS DATE), 'ACT',
       TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE)
FROM doc, LATERAL unnest(json_extract(content, '$.hojas.giros.data[*]')) AS t(r)
WHERE TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE) IS NOT NULL
  AND NOT isnan(TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE))
