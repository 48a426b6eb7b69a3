-- Latest landed reply per run, key and date range.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)
SELECT response_id, run_id, key, start_date, end_date, attempt, requested_at, landed_at, status, body, error, elapsed_ms
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, key, start_date, end_date ORDER BY landed_at DESC, response_id DESC) AS rn FROM r)
WHERE rn = 1
