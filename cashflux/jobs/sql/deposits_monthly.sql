-- Monthly deposit view (management and regulatory) of four products for 2026-05-04.
WITH doc AS (SELECT content FROM param_docs WHERE model = 'ssv' AND version_date <= DATE '2026-05-04'
             ORDER BY version_date DESC, doc_id DESC LIMIT 1),
prods(product, subproduct) AS (VALUES ('CTA_CTE', 'CTA. CORRIENTE'), ('CTA_VTA', 'CTA. VISTA'),
                                      ('AGD', 'CTA. AHORRO GIRO DIFERIDO'), ('AGI', 'CTA. AHORRO INCONDICIONAL')),
bsum AS (
  SELECT p.product, coalesce(sum(b.principal), 0) AS b
  FROM prods p LEFT JOIN balances b ON b.subproduct = p.subproduct AND b.as_of = DATE '2026-05-04'
  GROUP BY p.product
), core AS (
  SELECT json_extract_string(r, '$[0]') AS product, max(TRY_CAST(json_extract_string(r, '$[1]') AS DOUBLE)) AS core
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.core.data[*]')) AS t(r) GROUP BY 1
), views AS (
  SELECT 'management' AS view, s.product, s.b, coalesce(c.core, 0) AS core FROM bsum s LEFT JOIN core c USING (product)
  UNION ALL SELECT 'regulatory', product, b, 0.70 * b FROM bsum
), curve AS (
  SELECT json_extract_string(content, '$.hojas.curvas.columns[' || ci || ']') AS product,
         CAST(TRY_CAST(json_extract_string(r, '$[0]') AS DOUBLE) AS INTEGER) AS k,
         TRY_CAST(json_extract_string(r, '$[' || ci || ']') AS DOUBLE) AS f
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.curvas.data[*]')) AS t(r),
       LATERAL (SELECT unnest(range(1, CAST(json_array_length(json_extract(content, '$.hojas.curvas.columns')) AS BIGINT))) AS ci) AS s
), steps AS (SELECT product, k, f, lag(f) OVER (PARTITION BY product ORDER BY k) AS f_prev FROM curve)
SELECT DATE '2026-05-04' AS as_of, view, product, 'noncore' AS row_role, 0 AS k,
       CAST(DATE '2026-05-04' + 1 AS DATE) AS flow_date, b - core AS principal FROM views
UNION ALL
SELECT DATE '2026-05-04', v.view, v.product, 'installment', s.k,
       last_day(CAST(DATE '2026-05-04' + to_months(s.k - 1) AS DATE)), v.core * (s.f_prev - s.f)
FROM views v JOIN steps s USING (product) WHERE s.k >= 1
UNION ALL
SELECT DATE '2026-05-04', view, product, 'total_noncore', 0, CAST(DATE '2026-05-04' + 1 AS DATE), b - core
FROM views WHERE view = 'regulatory'
UNION ALL
SELECT DATE '2026-05-04', view, product, 'total_core', 0, CAST(DATE '2026-05-04' + 1 AS DATE), core
FROM views WHERE view = 'regulatory'
