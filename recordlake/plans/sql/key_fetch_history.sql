-- Per key as sent: requests, data replies, request span, latest outcome, last data run date.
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
SELECT c.key, count(*) AS n_requests, count(*) FILTER (WHERE outcome = 'data') AS n_with_data,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       arg_max(outcome, (requested_at, response_id)) AS last_outcome,
       max(f.run_date) FILTER (WHERE outcome = 'data') AS last_data_run_date
FROM c LEFT JOIN fetch_runs f ON c.run_id = f.run_id GROUP BY c.key
