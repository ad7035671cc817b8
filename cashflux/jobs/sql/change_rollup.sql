-- Output change with subtotals per currency and a grand total, percentages from the sums.
WITH d AS (SELECT max(as_of) AS cur FROM flow_history),
p AS (SELECT max(as_of) AS prev FROM flow_history, d WHERE as_of < d.cur),
g AS (
  SELECT currency, product,
         coalesce(sum(CASE WHEN as_of = p.prev THEN principal END), 0) AS previous,
         coalesce(sum(CASE WHEN as_of = d.cur THEN principal END), 0) AS current
  FROM flow_history, d, p WHERE as_of = d.cur OR as_of = p.prev
  GROUP BY currency, product
), r AS (
  SELECT CASE grouping(currency, product) WHEN 0 THEN 'detail' WHEN 1 THEN 'currency' ELSE 'total' END AS level,
         currency, product, sum(previous) AS previous, sum(current) AS current, sum(current - previous) AS diff
  FROM g GROUP BY ROLLUP (currency, product)
)
SELECT level, currency, product, previous, current, diff,
       CASE WHEN previous = 0 THEN 0 ELSE diff / abs(previous) * 100 END AS pct
FROM r
