-- Mutual-fund positions at 2026-05-04 as flows on the coupon date, repriced at maturity.
SELECT position_id, currency, ticker, coupon_date AS payment_date, maturity_date AS repricing_date,
       principal, interest, pv_principal, pv_interest
FROM positions
WHERE as_of = DATE '2026-05-04' AND upper(product) = 'INVERSIONES FINANCIERAS FONDOS MUTUOS'
