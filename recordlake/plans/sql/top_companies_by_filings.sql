-- Ten companies with most distinct documents, ranked.
WITH c AS (SELECT cnpj, count(DISTINCT numero_perdcomp) AS n_documents, count(*) AS n_rows
           FROM serving_filings WHERE cnpj IS NOT NULL GROUP BY cnpj)
SELECT cnpj, n_documents, n_rows, CAST(row_number() OVER (ORDER BY n_documents DESC, cnpj ASC) AS INTEGER) AS rank
FROM c ORDER BY n_documents DESC, cnpj ASC LIMIT 10
