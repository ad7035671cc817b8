-- Consumer delinquency flows published for 2026-04-30, per product and subproduct.
SELECT product, subproduct, coalesce(sum(principal), 0) AS principal, count(*) AS rows,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM flow_history WHERE model = 'mora_consumo' AND as_of = DATE '2026-04-30'
GROUP BY product, subproduct
