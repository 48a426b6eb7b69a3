-- One row per document and status interval of the serving table.
WITH d AS (
    SELECT numero_perdcomp, data_processamento AS day, CASE WHEN count(s) = count(*) THEN min(s) END AS situacao
    FROM (SELECT *, upper(regexp_replace(situacao, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')) AS s FROM serving_filings) GROUP BY ALL),
b AS (SELECT *, lag(situacao) OVER w IS DISTINCT FROM situacao OR lag(day) OVER w IS NULL AS begins
      FROM d WINDOW w AS (PARTITION BY numero_perdcomp ORDER BY day)),
i AS (SELECT *, lead(day) OVER (PARTITION BY numero_perdcomp ORDER BY day) AS next_day FROM b WHERE begins)
SELECT numero_perdcomp, situacao, day AS valid_from, next_day - 1 AS valid_to, next_day IS NULL AS is_current FROM i
