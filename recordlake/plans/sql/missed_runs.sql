-- Odd days between the first and last scheduled run without a successful run.
WITH s AS (SELECT * FROM fetch_runs WHERE run_kind = 'scheduled'),
days AS (SELECT CAST(d AS DATE) AS run_date FROM s, range((SELECT min(run_date) FROM s), (SELECT max(run_date) FROM s) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d) GROUP BY 1),
e AS (SELECT run_date FROM days WHERE day(run_date) % 2 = 1),
p AS (SELECT run_date, count(*) AS n_attempts, bool_or(state = 'success') AS ok, arg_max(state, (attempt, run_id)) AS last_state FROM s GROUP BY run_date)
SELECT e.run_date, coalesce(p.n_attempts, 0) AS n_attempts, p.last_state FROM e LEFT JOIN p ON e.run_date = p.run_date
WHERE NOT coalesce(p.ok, false)
