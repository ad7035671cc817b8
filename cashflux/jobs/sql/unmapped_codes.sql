-- Installment code combinations at 2026-05-04 that no loan model rule maps.
WITH c AS ({{clean_installments}}),
rules(system, product, subproduct) AS (
  SELECT 'CRC', '150001', unnest(['1','4','31','33','35','68','69','71','73','78','81','16','24','36','43','75',
                                  '27','32','34','37','42','46'])
  UNION ALL SELECT 'REC', '150001', unnest(['1','4','16','23','24','27','31','32','35','37','42','43','46','100'])
  UNION ALL SELECT 'CRUGE', NULL, '0'
  UNION ALL SELECT 'SEL', '150001', unnest(['80','82'])
  UNION ALL SELECT 'HIP', '150003', unnest(['20','30','40','50','60','70','80','90','120','130','150','170','180',
                                            '190','200','220','230','235','240','260','335','435','535','635','735',
                                            '835','935','970','980','990','1235','1335','1535','1735','1835','1935',
                                            '2035','2235','2335','2435','2635','9735','9835','9935'])
)
SELECT c.system, c.product, c.subproduct, count(*) AS rows
FROM c
WHERE c.as_of = DATE '2026-05-04'
  AND NOT EXISTS (SELECT 1 FROM rules r WHERE r.system = c.system AND r.subproduct = c.subproduct
                  AND (r.product IS NULL OR r.product = c.product))
GROUP BY c.system, c.product, c.subproduct
