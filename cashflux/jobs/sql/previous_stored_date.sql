-- For each stored process date, the previous stored date.
SELECT CAST(NULL AS VARCHAR) AS model, as_of, lag(as_of) OVER (ORDER BY as_of) AS previous
FROM (SELECT DISTINCT as_of FROM flow_history)
