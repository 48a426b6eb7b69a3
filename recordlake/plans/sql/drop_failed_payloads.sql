-- Distinct successful replies whose body is one JSON value other than null or [].
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
v AS (SELECT * FROM r WHERE status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false))
SELECT response_id, run_id, key, status, CASE json_type(body::JSON) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind FROM v
WHERE json_type(body::JSON) <> 'NULL' AND NOT (json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) = 0)
