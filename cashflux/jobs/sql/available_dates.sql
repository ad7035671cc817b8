-- Stored process dates before 2026-05-04, newest first.
SELECT as_of, CAST(row_number() OVER (ORDER BY as_of DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT as_of FROM flow_history WHERE as_of < DATE '2026-05-04')
