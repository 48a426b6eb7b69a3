-- Per distinct reply: whether the body is one JSON value, and its type.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)
SELECT response_id, coalesce(json_valid(body), false) AS decoded,
       CASE WHEN coalesce(json_valid(body), false) THEN CASE json_type(body::JSON) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind
FROM r
