-- Per run: rows and distinct keys (exact; estimates must match below 100).
SELECT run_id, count(*) AS n_rows, count(DISTINCT key) AS approx_keys FROM api_responses GROUP BY run_id
