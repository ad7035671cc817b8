-- Product by currency grid of the percentage change of published principal.
WITH d AS (SELECT max(as_of) AS cur FROM flow_history),
p AS (SELECT max(as_of) AS prev FROM flow_history, d WHERE as_of < d.cur),
g AS (
  SELECT currency, product,
         coalesce(sum(CASE WHEN as_of = p.prev THEN principal END), 0) AS previous,
         coalesce(sum(CASE WHEN as_of = d.cur THEN principal END), 0) AS current
  FROM flow_history, d, p WHERE as_of = d.cur OR as_of = p.prev
  GROUP BY currency, product
), c AS (
  SELECT currency, product, CASE WHEN previous = 0 THEN 0 ELSE (current - previous) / abs(previous) * 100 END AS pct
  FROM g
)
SELECT product, max(CASE WHEN currency = 'CLP' THEN pct END) AS CLP, max(CASE WHEN currency = 'CLF' THEN pct END) AS CLF,
       max(CASE WHEN currency = 'USD' THEN pct END) AS USD
FROM c GROUP BY product
