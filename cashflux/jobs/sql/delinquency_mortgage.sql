-- Mortgage book delinquency flows per day for 2026-05-04, as one segment.
WITH c AS ({{clean_installments}}),
doc AS (SELECT content FROM param_docs WHERE model = 'mora_hipotecario' AND version_date <= DATE '2026-05-04'
        ORDER BY version_date DESC, doc_id DESC LIMIT 1),
loans AS (SELECT 'HIPOTECARIO' AS segment, due_date, principal, interest FROM c
          WHERE as_of = DATE '2026-05-04' AND system = 'HIP' AND product = '150003'
            AND subproduct IN ('20','30','40','50','60','70','80','90','120','130','150','170','180','190','200','220',
                               '230','235','240','260','335','435','535','635','735','835','935','970','980','990',
                               '1235','1335','1535','1735','1835','1935','2035','2235','2335','2435','2635','9735',
                               '9835','9935')),
segs(segment) AS (VALUES ('HIPOTECARIO')),
{{_delinquency_body}}
