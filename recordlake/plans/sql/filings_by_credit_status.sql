-- Distinct documents per normalised credit type and status.
SELECT upper(regexp_replace(tipo_credito, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS tipo_credito, upper(regexp_replace(situacao, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS situacao,
       count(DISTINCT numero_perdcomp) AS n_documents
FROM serving_filings GROUP BY 1, 2
