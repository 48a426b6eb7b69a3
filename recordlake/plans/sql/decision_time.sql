-- Per credit type: documents, decided ones, and the median wait for the first decision on 2026-12-31.
WITH r AS (
    SELECT regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS doc, upper(regexp_replace(tipo_credito, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS tipo_credito, upper(regexp_replace(situacao, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS status,
        CASE WHEN regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) <> '' THEN try_cast(regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) || '-' || lpad(coalesce(nullif(regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 3), ''), '1'), 2, '0')
        || '-' || lpad(coalesce(nullif(regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 5), ''), '1'), 2, '0') AS DATE) END AS sent,
        CASE WHEN regexp_extract(data_atualizacao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) <> '' THEN try_cast(regexp_extract(data_atualizacao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) || '-' || lpad(coalesce(nullif(regexp_extract(data_atualizacao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 3), ''), '1'), 2, '0')
        || '-' || lpad(coalesce(nullif(regexp_extract(data_atualizacao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 5), ''), '1'), 2, '0') AS DATE) END AS updated
    FROM filing_records WHERE coalesce(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') <> ''),
d AS (
    SELECT doc, min(tipo_credito) AS tipo_credito, min(sent) AS filed,
        min(updated) FILTER (WHERE status <> 'EM ANALISE') AS decided, count(*) FILTER (WHERE status <> 'EM ANALISE') AS n
    FROM r GROUP BY doc HAVING filed IS NOT NULL AND (n = 0 OR decided IS NOT NULL)),
w AS (SELECT tipo_credito, greatest(coalesce(decided, DATE '2026-12-31') - filed, 0) AS wait, decided IS NOT NULL AS is_decided FROM d),
t AS (SELECT DISTINCT tipo_credito, wait FROM w WHERE is_decided),
p AS (SELECT t.tipo_credito, t.wait, count(*) FILTER (WHERE w.wait = t.wait AND is_decided) / count(*) AS falls
      FROM t JOIN w ON w.tipo_credito IS NOT DISTINCT FROM t.tipo_credito AND w.wait >= t.wait GROUP BY ALL),
s AS (SELECT tipo_credito, wait, product(1 - falls) OVER (PARTITION BY tipo_credito ORDER BY wait) AS waiting FROM p),
m AS (SELECT tipo_credito, min(wait) AS median_days FROM s WHERE waiting <= 0.5 + 1e-9 GROUP BY 1)
SELECT a.*, m.median_days::INTEGER AS median_days
FROM (SELECT tipo_credito, count(*) AS n_documents, count(*) FILTER (WHERE is_decided) AS n_decided FROM w GROUP BY 1) a
LEFT JOIN m ON m.tipo_credito IS NOT DISTINCT FROM a.tipo_credito
