-- Per company: rows and distinct documents (exact; estimates must match below 100).
SELECT cnpj, count(*) AS n_rows, count(DISTINCT numero_perdcomp) AS approx_documents
FROM serving_filings WHERE cnpj IS NOT NULL GROUP BY cnpj
