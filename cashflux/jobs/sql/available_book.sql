-- Available-for-sale and repo books at 2026-05-04 with instrument code and class.
WITH recent AS (
  SELECT * FROM positions
  WHERE as_of > DATE '2026-05-04' - INTERVAL 10 DAY
    AND NOT (coalesce(contains(lower(product), 'publico'), false)
             AND coalesce(contains(accounting_class, 'htm'), false))
), at_t AS (
  SELECT *, substr(ticker, 1, 3) AS code,
         CASE WHEN product IN ('INVERSIONES FINANCIERAS FONDOS MUTUOS', 'INVERSIONES FINANCIERAS FONDOS MUTUOS DERIVADOS')
              THEN 'Inversion Financiera Privado' ELSE product END AS book_product
  FROM recent
  WHERE as_of = DATE '2026-05-04'
    AND (starts_with(product, 'Inversion Financiera') OR starts_with(product, 'INVERSIONES FINANCIERAS'))
), kinds AS (
  SELECT *, 'available' AS kind FROM at_t
  WHERE (ends_with(subproduct, 'Disp') OR ends_with(subproduct, 'Disp_Liq') OR ends_with(subproduct, 'MUTUOS'))
    AND coalesce(upper(accounting_class) <> 'HTM', true)
    AND NOT coalesce(starts_with(ticker, 'LCH'), false)
  UNION ALL
  SELECT *, 'repo' AS kind FROM at_t
  WHERE ends_with(subproduct, 'Pcto') OR ends_with(subproduct, 'Pcto_Liq')
), classed AS (
  SELECT *,
    CASE WHEN code IN ('BCP', 'BTP', 'PDB') THEN 'GobCLP'
         WHEN code IN ('BCU', 'BTU') OR (kind = 'repo' AND code = 'CER') THEN 'GobCLF'
         WHEN code = 'DPF' OR (kind = 'repo' AND code = 'FFM') THEN 'DPF'
         WHEN code = 'DPR' THEN 'DPR'
         WHEN code = 'BBC' AND currency = 'CLP' THEN 'BBC'
         WHEN code IN ('LCH', 'BBC') AND currency = 'CLF' THEN 'LCH' END AS class
  FROM kinds
)
SELECT position_id, kind, book_product AS product, code, class, currency, pv_principal, pv_interest,
       days_to_maturity, repo_days
FROM classed WHERE class IS NOT NULL
