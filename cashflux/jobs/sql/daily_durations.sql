-- Seconds per run date and known model, plus day totals, after dropping re-inserted timing records.
WITH dedup AS (
  SELECT run_date, seconds, first(model_seconds ORDER BY inserted, timing_id) AS ms
  FROM run_timings GROUP BY run_date, seconds
), valid AS (SELECT run_date, ms FROM dedup WHERE json_valid(ms) AND json_type(ms) = 'OBJECT'),
per AS (
  SELECT run_date, k AS model, TRY_CAST(json_extract_string(ms, '$."' || k || '"') AS DOUBLE) AS v
  FROM valid, LATERAL unnest(json_keys(ms)) AS t(k)
)
SELECT run_date, model, sum(v) AS seconds FROM per
WHERE model IN ('mora_consumo', 'mora_cae', 'mora_comercial', 'mora_hipotecario', 'prepago_consumo',
                'prepago_hipotecario', 'prepago_tarjetas', 'nmd', 'lc', 'ssv', 'inversiones')
GROUP BY run_date, model
UNION ALL
SELECT run_date, 'TOTAL' AS model, sum(seconds) AS seconds FROM dedup GROUP BY run_date
