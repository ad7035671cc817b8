-- Parameter files added, removed, changed or unchanged between the snapshots of 2026-04-30 and 2026-05-04.
WITH m AS (SELECT version_date, model, file_name, sha256(content) AS sha FROM param_docs
           WHERE version_date IN (DATE '2026-04-30', DATE '2026-05-04')),
g AS (SELECT model, file_name, max(CASE WHEN version_date = DATE '2026-04-30' THEN sha END) AS a,
             max(CASE WHEN version_date = DATE '2026-05-04' THEN sha END) AS b
      FROM m GROUP BY model, file_name)
SELECT model, file_name,
       CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' WHEN a <> b THEN 'changed' ELSE 'same' END AS status
FROM g
