-- One row per company of the three tables: most frequent name and rows in each table.
WITH raw AS (
    SELECT line AS k, NULL AS n, 1 AS l, 0 AS f, 0 AS s FROM key_lines
    UNION ALL SELECT contribuinte_ni, contribuinte_nome, 0, 1, 0 FROM filing_records
    UNION ALL SELECT cnpj::VARCHAR, razao_social, 0, 0, 1 FROM serving_filings),
d AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(k, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '^[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)$')
         THEN floor(try_cast(regexp_replace(k, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS DECIMAL(38, 18)))::DECIMAL(38, 0)::VARCHAR
         ELSE translate(regexp_replace(regexp_replace(k, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '[^\p{Nd}]', '', 'g'), '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩', '01234567890123456789') END AS digits,
        nullif(upper(regexp_replace(regexp_replace(nfc_normalize(n), '[\t\n\x0B\f\r \x{85}\pZ]+', ' ', 'g'), '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')), '') AS name FROM raw),
c AS (SELECT *, CASE WHEN regexp_matches(digits, '[1-9]') AND length(digits) <= 14 THEN lpad(digits, 14, '0') END AS company_key FROM d),
n AS (SELECT company_key, name, row_number() OVER (PARTITION BY company_key ORDER BY count(*) DESC, name) AS place
      FROM c WHERE name IS NOT NULL GROUP BY company_key, name)
SELECT c.company_key, any_value(n.name) AS name, sum(l)::BIGINT AS n_lines, sum(f)::BIGINT AS n_filings, sum(s)::BIGINT AS n_served
FROM c LEFT JOIN n ON n.company_key = c.company_key AND n.place = 1
WHERE c.company_key IS NOT NULL GROUP BY c.company_key
