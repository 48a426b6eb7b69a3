-- Per company: rows, raw names and normalised names.
SELECT cnpj, count(*) AS n_rows, count(DISTINCT razao_social) AS n_names,
       count(DISTINCT upper(regexp_replace(regexp_replace(nfc_normalize(razao_social), '[\t\n\x0B\f\r \x{85}\pZ]+', ' ', 'g'), '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'))) AS n_names_normalized
FROM serving_filings WHERE cnpj IS NOT NULL GROUP BY cnpj
