-- Pledged collateral at 2026-05-04 per company, currency and settlement days.
SELECT company, currency, settlement_days,
       CAST(DATE '2026-05-04' + settlement_days AS DATE) AS payment_date,
       sum(coalesce(principal, 0)) AS principal, sum(coalesce(interest, 0)) AS interest,
       sum(coalesce(pv_principal, 0)) AS pv_principal, sum(coalesce(pv_interest, 0)) AS pv_interest
FROM positions
WHERE as_of = DATE '2026-05-04' AND starts_with(product, 'Inversion Financiera')
  AND (ends_with(subproduct, 'Gtia') OR ends_with(subproduct, 'Gtia_Liq'))
GROUP BY company, currency, settlement_days
