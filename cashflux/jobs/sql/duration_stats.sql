-- Per-model statistics of daily durations with the slow-latest-day flag.
WITH d AS ({{daily_durations}}),
m AS (
  SELECT model, avg(seconds) AS mean, median(seconds) AS median, min(seconds) AS min, max(seconds) AS max,
         count(*) AS count, arg_max(seconds, run_date) AS last
  FROM d WHERE model <> 'TOTAL' GROUP BY model
)
SELECT model, mean, median, min, max, count, last, count >= 3 AND last > 2 * median AS flagged FROM m
