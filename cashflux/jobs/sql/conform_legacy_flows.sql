-- Legacy spreadsheet rows conformed to typed columns.
WITH t AS (
  SELECT nullif(regexp_replace(model, '^[ \t]+|[ \t]+$', '', 'g'), '') AS model,
         regexp_replace(as_of, '^[ \t]+|[ \t]+$', '', 'g') AS as_of_t,
         regexp_replace(company, '^[ \t]+|[ \t]+$', '', 'g') AS company_t,
         regexp_replace(operation, '^[ \t]+|[ \t]+$', '', 'g') AS operation_t,
         nullif(regexp_replace(currency, '^[ \t]+|[ \t]+$', '', 'g'), '') AS currency,
         regexp_replace(settlement, '^[ \t]+|[ \t]+$', '', 'g') AS settlement_t,
         nullif(regexp_replace(product, '^[ \t]+|[ \t]+$', '', 'g'), '') AS product,
         nullif(regexp_replace(subproduct, '^[ \t]+|[ \t]+$', '', 'g'), '') AS subproduct,
         regexp_replace(installment_no, '^[ \t]+|[ \t]+$', '', 'g') AS installment_t,
         regexp_replace(due_date, '^[ \t]+|[ \t]+$', '', 'g') AS due_t,
         replace(regexp_replace(principal, '^[ \t]+|[ \t]+$', '', 'g'), ',', '.') AS p_t,
         replace(regexp_replace(interest, '^[ \t]+|[ \t]+$', '', 'g'), ',', '.') AS i_t
  FROM legacy_flows
)
SELECT model,
       CASE WHEN regexp_full_match(as_of_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(as_of_t, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(as_of_t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(as_of_t, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(as_of_t, '[0-9]{8}') THEN CAST(try_strptime(as_of_t, '%Y%m%d') AS DATE) END AS as_of,
       CASE WHEN regexp_full_match(company_t, '[+-]?[0-9]+') THEN TRY_CAST(company_t AS BIGINT) END AS company,
       CASE WHEN regexp_full_match(operation_t, '[+-]?[0-9]+') THEN TRY_CAST(operation_t AS BIGINT) END AS operation,
       currency,
       CASE WHEN regexp_full_match(settlement_t, '[+-]?[0-9]+') THEN TRY_CAST(settlement_t AS BIGINT) END AS settlement,
       product, subproduct,
       CASE WHEN regexp_full_match(installment_t, '[+-]?[0-9]+') THEN TRY_CAST(installment_t AS BIGINT) END AS installment_no,
       CASE WHEN regexp_full_match(due_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(due_t, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(due_t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(due_t, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(due_t, '[0-9]{8}') THEN CAST(try_strptime(due_t, '%Y%m%d') AS DATE) END AS due_date,
       CASE WHEN regexp_full_match(p_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_t AS DOUBLE) END AS principal,
       CASE WHEN regexp_full_match(i_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(i_t AS DOUBLE) END AS interest
FROM t
