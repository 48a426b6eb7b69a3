-- Per cleaned number and normalised status: first and last update (UTC) and rows.
WITH d AS (
    SELECT regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS doc, upper(regexp_replace(situacao, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS st,
           timezone('UTC', coalesce(try_strptime(data_atualizacao, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(data_atualizacao, '%Y-%m-%dT%H:%M:%S%z'))) AS seen
    FROM filing_records WHERE coalesce(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') <> '')
SELECT doc AS numero_perdcomp, st AS situacao, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS n_rows
FROM d GROUP BY doc, st
