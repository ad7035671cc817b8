-- Positions of the ten days up to 2026-05-04 without public held-to-maturity rows.
SELECT position_id, as_of, product, accounting_class
FROM positions
WHERE as_of > DATE '2026-05-04' - INTERVAL 10 DAY
  AND NOT (coalesce(contains(lower(product), 'publico'), false)
           AND coalesce(contains(accounting_class, 'htm'), false))
