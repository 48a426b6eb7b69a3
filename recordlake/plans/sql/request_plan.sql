-- Requests of the latest run: one per counted line of its list.
WITH l AS (SELECT line_id, list_name, line_no, line, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS key_raw FROM key_lines WHERE regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') <> ''),
run AS (SELECT * FROM fetch_runs ORDER BY run_date DESC, attempt DESC, run_id DESC LIMIT 1)
SELECT l.line_id, lpad(regexp_replace(l.key_raw, '[^\p{Nd}]', '', 'g'), greatest(length(regexp_replace(l.key_raw, '[^\p{Nd}]', '', 'g')), 14)::INTEGER, '0') AS key,
       coalesce(run.requested_start, run.run_date - INTERVAL 2 DAY)::DATE AS start_date, run.run_date AS end_date
FROM l JOIN run ON run.list_name = 'todas' OR run.list_name = l.list_name
