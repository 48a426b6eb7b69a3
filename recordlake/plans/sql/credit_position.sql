-- Claimed credit per company and current status, each document by its latest row.
WITH d AS (
    SELECT regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS doc, CASE WHEN regexp_matches(regexp_replace(contribuinte_ni, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '^[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)$')
         THEN floor(try_cast(regexp_replace(contribuinte_ni, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS DECIMAL(38, 18)))::DECIMAL(38, 0)::VARCHAR
         ELSE translate(regexp_replace(regexp_replace(contribuinte_ni, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '[^\p{Nd}]', '', 'g'), '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩', '01234567890123456789') END AS digits,
        upper(regexp_replace(situacao, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS situacao, CASE WHEN isfinite(valor_credito) THEN valor_credito END AS credit, epoch_us(coalesce(try_strptime(data_atualizacao, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(data_atualizacao, '%Y-%m-%dT%H:%M:%S%z'))) AS updated
    FROM filing_records WHERE coalesce(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') <> ''),
k AS (SELECT *, CASE WHEN regexp_matches(digits, '[1-9]') AND length(digits) <= 14 THEN lpad(digits, 14, '0') END AS company_key FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY updated DESC NULLS LAST, company_key NULLS LAST, situacao NULLS LAST, credit NULLS LAST) AS place FROM k)
SELECT company_key, situacao, count(*) AS n_documents, count(credit) AS n_valued, sum(credit) AS total_credit
FROM r WHERE place = 1 GROUP BY 1, 2
