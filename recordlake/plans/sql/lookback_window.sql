-- Per run: explicit start or run date minus two days, to the run date.
SELECT run_id, run_date, coalesce(requested_start, run_date - INTERVAL 2 DAY)::DATE AS start_date, run_date AS end_date
FROM fetch_runs
