-- Weight of each available position within its class, date, product and currency at 2026-05-04.
WITH book AS ({{available_book}}),
v AS (SELECT position_id, class, product, currency, coalesce(pv_principal, 0) + coalesce(pv_interest, 0) AS value
      FROM book WHERE kind = 'available')
SELECT position_id, class, value,
       value / nullif(sum(value) OVER (PARTITION BY class, product, currency), 0) AS weight
FROM v
