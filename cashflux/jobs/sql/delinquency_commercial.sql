-- Commercial sellers book delinquency flows per day for 2026-05-04.
WITH c AS ({{clean_installments}}),
doc AS (SELECT content FROM param_docs WHERE model = 'mora_comercial' AND version_date <= DATE '2026-05-04'
        ORDER BY version_date DESC, doc_id DESC LIMIT 1),
loans AS (SELECT 'SELLERS' AS segment, due_date, principal, interest FROM c
          WHERE as_of = DATE '2026-05-04' AND system = 'SEL' AND product = '150001' AND subproduct IN ('80', '82')),
segs(segment) AS (VALUES ('SELLERS')),
{{_delinquency_body}}
