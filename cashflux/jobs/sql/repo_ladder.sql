-- Repo book at 2026-05-04: present value per class and repo term, payable T plus repo days.
WITH book AS ({{available_book}})
SELECT class, CAST(repo_days AS INTEGER) AS repo_days, CAST(DATE '2026-05-04' + CAST(repo_days AS INTEGER) AS DATE) AS due_date,
       coalesce(sum(pv_principal), 0) AS principal, coalesce(sum(pv_interest), 0) AS interest,
       coalesce(sum(pv_principal), 0) + coalesce(sum(pv_interest), 0) AS amount
FROM book WHERE kind = 'repo' AND repo_days IS NOT NULL
GROUP BY class, repo_days
