-- Gold rows of silver with run date 2027-01-01: ASCII-digit document numbers (rows without
-- digits dropped), lenient 64-bit company keys and leading-date filing dates.
WITH s AS (
    SELECT *,
        regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS doc,
        regexp_replace(contribuinte_ni, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS ni,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) AS y,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 3) AS m,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 5) AS d
    FROM filing_records
)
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
