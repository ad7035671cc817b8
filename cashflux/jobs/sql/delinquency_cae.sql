-- Student-loan book (system CRUGE, subproduct 0) delinquency flows per day for 2026-05-04.
WITH c AS ({{clean_installments}}),
doc AS (SELECT content FROM param_docs WHERE model = 'mora_cae' AND version_date <= DATE '2026-05-04'
        ORDER BY version_date DESC, doc_id DESC LIMIT 1),
loans AS (SELECT 'CAE' AS segment, due_date, principal, interest FROM c
          WHERE as_of = DATE '2026-05-04' AND system = 'CRUGE' AND subproduct = '0'),
segs(segment) AS (VALUES ('CAE')),
{{_delinquency_body}}
