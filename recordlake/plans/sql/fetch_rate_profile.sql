-- Requests per run and minute.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)
SELECT run_id, date_trunc('minute', requested_at) AS minute, count(*) AS n_requests FROM r GROUP BY 1, 2
