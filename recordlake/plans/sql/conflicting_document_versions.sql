-- Documents whose versions disagree on type, credit, company key or filing date.
WITH d AS (
    SELECT regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS doc, tipo_documento, tipo_credito, contribuinte_ni,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) AS y,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 3) AS m,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 5) AS dd
    FROM filing_records WHERE coalesce(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') <> ''),
v AS (
    SELECT doc, 'tipo_documento' AS field, upper(regexp_replace(tipo_documento, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS v FROM d
    UNION ALL SELECT doc, 'tipo_credito', upper(regexp_replace(tipo_credito, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) FROM d
    UNION ALL SELECT doc, 'contribuinte_ni', lpad(regexp_replace(contribuinte_ni, '[^\p{Nd}]', '', 'g'), greatest(length(regexp_replace(contribuinte_ni, '[^\p{Nd}]', '', 'g')), 14)::INTEGER, '0') FROM d
    UNION ALL SELECT doc, 'data_transmissao', CAST(CASE WHEN y <> '' THEN try_cast(
        y || '-' || lpad(coalesce(nullif(m, ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(dd, ''), '1'), 2, '0')
        AS DATE) END AS VARCHAR) FROM d)
SELECT doc AS numero_perdcomp, field, count(DISTINCT v) AS n_values
FROM v WHERE v IS NOT NULL GROUP BY doc, field HAVING count(DISTINCT v) >= 2
