-- Listed keys with no data reply, with their distinct replies.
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
k AS (SELECT DISTINCT lpad(regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '[^\p{Nd}]', '', 'g'), greatest(length(regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '[^\p{Nd}]', '', 'g')), 14)::INTEGER, '0') AS key FROM key_lines WHERE regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') <> '')
SELECT k.key, (SELECT count(*) FROM c WHERE c.key = k.key) AS n_requests FROM k
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.key = k.key AND c.outcome = 'data')
