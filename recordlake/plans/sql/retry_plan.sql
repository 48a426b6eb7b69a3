-- Requests whose latest reply in a run failed transiently.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
x AS (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY requested_at DESC, attempt DESC, response_id DESC) AS rn,
             count(*) OVER (PARTITION BY run_id, key) AS n_attempts FROM r)
SELECT run_id, key, start_date, end_date, status AS last_status, n_attempts FROM x
WHERE rn = 1 AND (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599)
