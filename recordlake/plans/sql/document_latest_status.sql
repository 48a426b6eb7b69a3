-- Per cleaned document number: latest status by update instant, and its versions.
WITH d AS (
    SELECT regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS doc, situacao, data_atualizacao, epoch_us(coalesce(try_strptime(data_atualizacao, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(data_atualizacao, '%Y-%m-%dT%H:%M:%S%z'))) AS t
    FROM filing_records WHERE coalesce(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') <> ''),
r AS (
    SELECT *, row_number() OVER (PARTITION BY doc ORDER BY t DESC NULLS LAST, situacao ASC NULLS FIRST,
                                 data_atualizacao ASC NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY doc) AS n_versions
    FROM d)
SELECT doc AS numero_perdcomp, situacao, data_atualizacao, n_versions FROM r WHERE rn = 1
