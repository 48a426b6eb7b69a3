-- Per document number: gold and serving rows and equal normalised status sets.
WITH s AS (
    SELECT *,
        regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS doc,
        regexp_replace(contribuinte_ni, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS ni,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) AS y,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 3) AS m,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 5) AS d
    FROM filing_records
),
gold AS (
SELECT
    doc AS numero_perdcomp,
    tipo_documento,
    tipo_credito,
    situacao,
    descricao_situacao,
    CASE WHEN regexp_matches(ni, '^[+-]?[0-9]+(\.[0-9]*)?$')
         THEN try_cast(regexp_extract(ni, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS cnpj,
    contribuinte_nome AS razao_social,
    CASE WHEN y <> '' THEN try_cast(
        y || '-' || lpad(coalesce(nullif(m, ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(d, ''), '1'), 2, '0')
        AS DATE) END AS data_transmissao,
    DATE '2027-01-01' AS data_processamento
FROM s
WHERE doc IS NOT NULL AND doc <> ''
),
g AS (SELECT numero_perdcomp, count(*) AS n, list_sort(list_distinct(list(upper(regexp_replace(situacao, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'))))) AS st
      FROM gold GROUP BY 1),
v AS (SELECT numero_perdcomp, count(*) AS n, list_sort(list_distinct(list(upper(regexp_replace(situacao, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'))))) AS st
      FROM serving_filings GROUP BY 1)
SELECT coalesce(g.numero_perdcomp, v.numero_perdcomp) AS numero_perdcomp,
       coalesce(g.n, 0) AS n_gold, coalesce(v.n, 0) AS n_serving,
       coalesce(g.n IS NOT NULL AND v.n IS NOT NULL AND g.st = v.st, false) AS status_match
FROM g FULL OUTER JOIN v ON g.numero_perdcomp = v.numero_perdcomp
