-- Days since 2010 that no successful reply of a listed key covers, as unbroken stretches.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
c AS (
    SELECT *,
        CASE WHEN status IS NULL THEN 'transport_error'
             WHEN status = 412 THEN 'precondition_failed'
             WHEN status BETWEEN 400 AND 599 THEN 'http_error'
             WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'not_json'
             WHEN json_type(body::JSON) = 'NULL' THEN 'empty'
             WHEN json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) = 0 THEN 'empty'
             WHEN json_type(body::JSON) = 'OBJECT' AND json_keys(body::JSON) = [] THEN 'empty'
             WHEN json_type(body::JSON) = 'BOOLEAN' AND NOT (body::JSON)::BOOLEAN THEN 'empty'
             WHEN json_type(body::JSON) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND (body::JSON)::DOUBLE = 0 THEN 'empty'
             WHEN json_type(body::JSON) = 'VARCHAR' AND (body::JSON)->>'$' = '' THEN 'empty'
             ELSE 'data' END AS outcome
    FROM r),
l AS (SELECT regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS key_raw FROM key_lines),
g AS (SELECT regexp_replace(key_raw, '[^\p{Nd}]', '', 'g') AS digits FROM l WHERE key_raw <> ''),
k AS (SELECT DISTINCT lpad(digits, greatest(length(digits), 14)::INTEGER, '0') AS key FROM g),
spans AS (SELECT DISTINCT key, greatest(start_date, DATE '2010-01-01') AS a, least(end_date, DATE '2026-12-31') AS b
          FROM c WHERE outcome IN ('data', 'empty') AND start_date <= end_date),
covered AS (SELECT DISTINCT key, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM spans WHERE a <= b),
days AS (SELECT key, day::DATE AS day FROM k, generate_series(DATE '2010-01-01', DATE '2026-12-31', INTERVAL 1 DAY) d(day)),
open_days AS (SELECT * FROM days ANTI JOIN covered USING (key, day)),
islands AS (SELECT *, day - row_number() OVER (PARTITION BY key ORDER BY day)::INTEGER AS island FROM open_days)
SELECT key, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days FROM islands GROUP BY key, island
