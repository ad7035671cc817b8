-- Daily deposit flows for 2026-05-04: decayed account products with the first-band floor, CLP term
-- deposits with the contractual floor, and contractual CLF and USD term deposits.
WITH doc AS (SELECT content FROM param_docs WHERE model = 'nmd' AND version_date <= DATE '2026-05-04'
             ORDER BY version_date DESC, doc_id DESC LIMIT 1),
map(subproduct, currency, product) AS (VALUES
  ('CTA. VISTA', 'CLP', 'CTA_VTA_CLP'), ('CTA. CORRIENTE', 'CLP', 'CTA_CTE_CLP'),
  ('CTA. AHORRO GIRO DIFERIDO', 'CLF', 'AGD_CLF'), ('CTA. AHORRO INCONDICIONAL', 'CLF', 'AGI_CLF'),
  ('DAP', 'CLP', 'DAP_CLP'), ('DAP', 'CLF', 'DAP_CLF'), ('DAP', 'USD', 'DAP_USD')),
sums AS (
  SELECT m.product, b.due_date, sum(coalesce(b.principal, 0) + coalesce(b.interest, 0)) AS amount
  FROM balances b JOIN map m ON b.subproduct = m.subproduct AND b.currency = m.currency
  WHERE b.as_of = DATE '2026-05-04' GROUP BY 1, 2
), decayed(product) AS (VALUES ('CTA_VTA_CLP'), ('CTA_CTE_CLP'), ('AGD_CLF'), ('AGI_CLF'), ('DAP_CLP')),
bal AS (SELECT d.product, coalesce(sum(s.amount), 0) AS b FROM decayed d LEFT JOIN sums s USING (product) GROUP BY 1),
lam AS (
  SELECT json_extract_string(r, '$[0]') AS product, TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE) AS lam
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.decaimiento.data[*]')) AS t(r)
), core AS (
  SELECT json_extract_string(content, '$.hojas.core.columns[' || ci || ']') AS product,
         TRY_CAST(json_extract_string(content, '$.hojas.core.data[0][' || ci || ']') AS DOUBLE) AS c
  FROM doc, LATERAL (SELECT unnest(range(0, CAST(json_array_length(json_extract(content, '$.hojas.core.columns')) AS BIGINT))) AS ci) AS s
), base AS (
  SELECT b.product, b.b, coalesce(c.c, 0) AS c, l.lam
  FROM bal b LEFT JOIN lam l USING (product) LEFT JOIN core c USING (product)
), f AS (
  SELECT product, day,
         CASE WHEN day <= 1095 THEN c * (exp(-lam * (day - 1)) - exp(-lam * day)) ELSE c * exp(-lam * 1095) END
         + CASE WHEN day = 1 THEN b - c ELSE 0 END AS flow
  FROM (SELECT *, CAST(unnest(range(1, 1097)) AS INTEGER) AS day FROM base)
), acc AS (
  SELECT product, day, flow, sum(flow) OVER (PARTITION BY product) AS total,
         max(CASE WHEN day = 1 THEN flow END) OVER (PARTITION BY product) AS f1
  FROM f WHERE product <> 'DAP_CLP'
), accounts AS (
  SELECT product, day,
         CASE WHEN day = 1 THEN flow + greatest(0, 0.25 * total - f1)
              WHEN total - f1 = 0 THEN flow
              ELSE flow - greatest(0, 0.25 * total - f1) * flow / (total - f1) END AS principal
  FROM acc
), dap AS (
  SELECT f.product, f.day, f.flow,
         CASE WHEN f.day <= 90 THEN greatest(f.flow, 0.25 * coalesce(s.amount, 0)) ELSE f.flow END AS nf
  FROM f LEFT JOIN sums s ON s.product = f.product AND date_diff('day', DATE '2026-05-04', s.due_date) = f.day
  WHERE f.product = 'DAP_CLP'
), dap2 AS (
  SELECT *, sum(nf - flow) OVER () AS added, max(CASE WHEN nf > 0 THEN day END) OVER () AS last_pos FROM dap
), term AS (
  SELECT product, day, CASE WHEN day = last_pos THEN greatest(0, nf - added) ELSE nf END AS principal FROM dap2
)
SELECT DATE '2026-05-04' AS as_of, product, day, CAST(DATE '2026-05-04' + day AS DATE) AS flow_date, principal,
       CAST(NULL AS DOUBLE) AS interest
FROM (SELECT * FROM accounts UNION ALL SELECT * FROM term)
UNION ALL
SELECT DATE '2026-05-04', product, CAST(date_diff('day', DATE '2026-05-04', due_date) AS INTEGER), due_date, amount,
       CAST(NULL AS DOUBLE)
FROM sums WHERE product IN ('DAP_CLF', 'DAP_USD') AND due_date IS NOT NULL
