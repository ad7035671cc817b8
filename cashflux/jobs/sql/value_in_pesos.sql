-- Fund, HTM and RT flows at 2026-05-04 valued in pesos at the exchange rates of that day.
WITH rates AS (
  SELECT ticker AS currency, arg_max(price_mid, file_name) AS rate
  FROM prices WHERE instrument = 'TCRC' AND price_date = DATE '2026-05-04' GROUP BY ticker
), pos AS (SELECT * FROM positions WHERE as_of = DATE '2026-05-04'),
sets AS (
  SELECT 'funds' AS flow_set, position_id, currency, pv_principal, pv_interest FROM pos
  WHERE upper(product) = 'INVERSIONES FINANCIERAS FONDOS MUTUOS'
  UNION ALL
  SELECT 'htm', position_id, currency, pv_principal, pv_interest FROM pos
  WHERE accounting_class = 'HTM' AND product NOT IN ('Spot', 'IRS') AND NOT starts_with(product, 'Venta')
    AND NOT contains(subproduct, 'RT')
    AND NOT (ends_with(subproduct, 'TGR_Pcto') OR ends_with(subproduct, 'Gtia') OR ends_with(subproduct, 'Gtia_Liq'))
  UNION ALL
  SELECT 'rt', position_id, currency, pv_principal, pv_interest FROM pos
  WHERE product <> 'Spot' AND contains(upper(subproduct), 'RT')
), valued AS (
  SELECT s.flow_set, s.position_id, s.currency,
         CASE WHEN s.currency = 'CLP' THEN 1.0 ELSE r.rate END AS rate,
         coalesce(s.pv_principal, 0) + coalesce(s.pv_interest, 0) AS v
  FROM sets s LEFT JOIN rates r ON s.currency = r.currency
)
SELECT flow_set, position_id, currency, rate, v * rate AS amount_clp
FROM valued WHERE flow_set = 'funds' OR rate IS NOT NULL
