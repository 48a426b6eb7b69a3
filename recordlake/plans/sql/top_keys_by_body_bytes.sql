-- Twenty keys with most reply body bytes.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
k AS (SELECT key, coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes, count(*) AS n_replies FROM r GROUP BY key)
SELECT key, total_bytes, n_replies, CAST(row_number() OVER (ORDER BY total_bytes DESC, key ASC) AS INTEGER) AS rank
FROM k ORDER BY total_bytes DESC, key ASC LIMIT 20
