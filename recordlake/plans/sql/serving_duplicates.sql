-- Groups of identical serving rows with two or more members.
SELECT numero_perdcomp, tipo_documento, tipo_credito, situacao, descricao_situacao, cnpj, razao_social,
       data_transmissao, data_processamento, count(*) AS n_copies
FROM serving_filings GROUP BY ALL HAVING count(*) >= 2
