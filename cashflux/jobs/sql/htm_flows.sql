-- Held-to-maturity securities at 2026-05-04 paid at maturity, labelled by issuer family.
SELECT position_id,
       CASE WHEN starts_with(ticker, 'LCH') THEN 'LCHR' WHEN starts_with(ticker, 'BBC') THEN 'BBC' ELSE 'Gob' END AS label,
       currency, maturity_date AS payment_date, pv_principal, pv_interest
FROM positions
WHERE as_of = DATE '2026-05-04' AND accounting_class = 'HTM'
  AND product NOT IN ('Spot', 'IRS') AND NOT starts_with(product, 'Venta')
  AND NOT contains(subproduct, 'RT')
  AND NOT (ends_with(subproduct, 'TGR_Pcto') OR ends_with(subproduct, 'Gtia') OR ends_with(subproduct, 'Gtia_Liq'))
