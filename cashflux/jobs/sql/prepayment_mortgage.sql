-- Mortgage prepayment per segment, scenario and period for 2026-05-04, every segment on the HIPOTECARIO curve.
WITH c AS ({{clean_installments}}),
doc AS (SELECT content FROM param_docs WHERE model = 'prepago_hipotecario' AND version_date <= DATE '2026-05-04'
        ORDER BY version_date DESC, doc_id DESC LIMIT 1),
rules(subproduct, segment) AS (
  SELECT unnest(['30','60','90','260','970','335','635','935','2635','9735']), 'COMERCIALES'
  UNION ALL SELECT unnest(['220','230','2235','2335']), 'CONSUMO'
  UNION ALL SELECT unnest(['20','40','240','235','435','2435']), 'LETRAS'
  UNION ALL SELECT unnest(['50','70','535','735']), 'MUTUO'
  UNION ALL SELECT unnest(['80','120','130','150','170','180','190','200','980','990','835','1235','1335','1535',
                           '1735','1835','1935','2035','9835','9935']), 'OTROS'
),
loans AS (
  SELECT r.segment, c.due_date, c.principal, c.interest FROM c JOIN rules r ON c.subproduct = r.subproduct
  WHERE c.as_of = DATE '2026-05-04' AND c.system = 'HIP' AND c.product = '150003'
),
cfg(snap_day, cap) AS (VALUES (10, 366)),
curve AS (
  SELECT CAST(TRY_CAST(json_extract_string(r, '$[0]') AS DOUBLE) AS INTEGER) AS period,
         TRY_CAST(json_extract_string(r, '$[' || ci || ']') AS DOUBLE) AS smm,
         json_extract_string(content, '$.hojas.smm.columns[' || ci || ']') AS series
  FROM doc, LATERAL unnest(json_extract(content, '$.hojas.smm.data[*]')) AS t(r),
       LATERAL (SELECT unnest(range(1, CAST(json_array_length(json_extract(content, '$.hojas.smm.columns')) AS BIGINT))) AS ci) AS s
),
smm AS (SELECT s.segment, c.period, c.smm FROM curve c CROSS JOIN (SELECT DISTINCT segment FROM rules) s
        WHERE c.series = 'HIPOTECARIO'),
{{_prepayment_body}}
