-- Distinct documents per filing month and normalised type.
SELECT date_trunc('month', data_transmissao)::DATE AS month, upper(regexp_replace(tipo_documento, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS tipo_documento,
       count(DISTINCT numero_perdcomp) AS n_documents
FROM serving_filings GROUP BY 1, 2
