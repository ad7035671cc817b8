-- Models ranked by total daily duration over the whole timing table.
WITH d AS ({{daily_durations}}),
t AS (SELECT model, sum(seconds) AS total FROM d WHERE model <> 'TOTAL' GROUP BY model)
SELECT model, total, total / sum(total) OVER () AS share, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank
FROM t
