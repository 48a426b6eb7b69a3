-- Per run: state, replies, keys, request span and duration.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
a AS (SELECT run_id, count(*) AS n_replies, count(DISTINCT key) AS n_keys, min(requested_at) AS first_requested_at,
             max(landed_at) AS last_landed_at FROM r GROUP BY run_id)
SELECT f.run_id, f.run_date, f.run_kind, f.state, coalesce(a.n_replies, 0) AS n_replies, coalesce(a.n_keys, 0) AS n_keys,
       a.first_requested_at, a.last_landed_at,
       floor(date_diff('microsecond', f.started_at, f.ended_at) / 1000000)::BIGINT AS duration_s
FROM fetch_runs f LEFT JOIN a ON f.run_id = a.run_id
