-- Silver rows split into gold, reported-invalid and silent drops, with failed casts.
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
flags AS (
    SELECT (regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') <> '') IS TRUE AS kept,
           (numero_perdcomp IS NULL OR trim(numero_perdcomp, ' ') = '' OR numero_perdcomp = 'null') AS reported
    FROM filing_records)
SELECT
    (SELECT count(*) FROM filing_records) AS silver_rows,
    (SELECT count(*) FROM gold) AS gold_rows,
    (SELECT count(*) FROM flags WHERE NOT kept AND reported) AS reported_invalid_rows,
    (SELECT count(*) FROM flags WHERE NOT kept AND NOT reported) AS silent_rows,
    (SELECT count(*) FROM gold WHERE cnpj IS NULL) AS null_cnpj_rows,
    (SELECT count(*) FROM gold WHERE data_transmissao IS NULL) AS null_date_rows
