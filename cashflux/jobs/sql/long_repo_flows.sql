-- Repos longer than 90 days at 2026-05-04 per class, currency and term, without haircut.
WITH book AS ({{available_book}})
SELECT class, currency, CAST(repo_days AS INTEGER) AS repo_days,
       CAST(DATE '2026-05-04' + CAST(repo_days AS INTEGER) AS DATE) AS flow_date,
       sum(coalesce(pv_principal, 0) + coalesce(pv_interest, 0)) AS amount
FROM book WHERE kind = 'repo' AND repo_days > 90
GROUP BY class, currency, repo_days
