-- Distinct raw filing times with the date they start with.
WITH d AS (SELECT DISTINCT data_transmissao FROM filing_records),
t AS (SELECT data_transmissao,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 1) AS y,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 3) AS m,
        regexp_extract(data_transmissao, '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T]|$)', 5) AS dd
      FROM d)
SELECT data_transmissao,
       CASE WHEN y <> '' THEN try_cast(
           y || '-' || lpad(coalesce(nullif(m, ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(dd, ''), '1'), 2, '0')
           AS DATE) END AS data_transmissao_date
FROM t
