-- Consumer delinquency flows per segment and day for 2026-05-04.
WITH c AS ({{clean_installments}}),
doc AS (SELECT content FROM param_docs WHERE model = 'mora_consumo' AND version_date <= DATE '2026-05-04'
        ORDER BY version_date DESC, doc_id DESC LIMIT 1),
rules(system, subproduct, segment) AS (
  SELECT 'CRC', unnest(['1','4','31','33','35','68','69','71','73','78','81']), 'CONSUMO'
  UNION ALL SELECT 'CRC', '16', 'AUTOMOTRIZ'
  UNION ALL SELECT 'CRC', unnest(['24','36','43','75']), 'REFINANCIADO'
  UNION ALL SELECT 'CRC', unnest(['27','32','34','37','42','46']), 'CONSOLIDADO'
  UNION ALL SELECT 'REC', unnest(['1','4','16','23','24','27','31','32','35','37','42','43','46','100']), 'RENEGOCIADO'
),
loans AS (
  SELECT r.segment, c.due_date, c.principal, c.interest FROM c JOIN rules r ON c.system = r.system AND c.subproduct = r.subproduct
  WHERE c.as_of = DATE '2026-05-04' AND c.product = '150001'
),
segs(segment) AS (VALUES ('CONSUMO'), ('AUTOMOTRIZ'), ('REFINANCIADO'), ('RENEGOCIADO'), ('CONSOLIDADO')),
{{_delinquency_body}}
