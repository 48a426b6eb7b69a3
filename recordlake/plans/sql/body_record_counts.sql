-- Per successful reply: outcome, bronze rows and body length in code points.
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
    FROM r)
SELECT response_id, outcome,
       CASE WHEN outcome = 'not_json' THEN 0
            WHEN json_type(body::JSON) = 'ARRAY' THEN json_array_length(body::JSON)
            WHEN json_type(body::JSON) = 'NULL' THEN 0 ELSE 1 END::BIGINT AS n_records,
       length(body)::BIGINT AS body_chars
FROM c WHERE status BETWEEN 200 AND 299
