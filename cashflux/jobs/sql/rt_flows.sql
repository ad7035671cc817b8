-- RT-marked securities at 2026-05-04 paid at maturity.
SELECT position_id, currency, maturity_date AS payment_date, pv_principal, pv_interest
FROM positions
WHERE as_of = DATE '2026-05-04' AND product <> 'Spot' AND contains(upper(subproduct), 'RT')
