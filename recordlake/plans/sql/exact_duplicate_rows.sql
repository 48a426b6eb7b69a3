-- Groups of identical silver rows with two or more members.
SELECT numero_perdcomp, tipo_documento, tipo_credito, situacao, descricao_situacao, contribuinte_ni, contribuinte_nome, data_transmissao, data_atualizacao, valor_credito, pendencias, count(*) AS n_copies FROM filing_records GROUP BY ALL HAVING count(*) >= 2
