-- Final reply per run and key when transient failures are re-sent up to three rounds.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
x AS (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY requested_at, response_id) AS round,
             (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599) AS transient FROM r),
y AS (SELECT * FROM x WHERE round <= 3),
f AS (SELECT run_id, key, coalesce(min(round) FILTER (WHERE NOT transient), max(round)) AS final_round FROM y GROUP BY 1, 2)
SELECT y.run_id, y.key, CAST(y.round AS INTEGER) AS rounds_used, y.status AS final_status, NOT y.transient AS settled
FROM y JOIN f ON y.run_id = f.run_id AND y.key = f.key AND y.round = f.final_round
