-- Per distinct normalised key: lines, lists and spellings.
WITH l AS (SELECT line_id, list_name, line_no, line, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS key_raw FROM key_lines WHERE regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') <> '')
SELECT lpad(regexp_replace(key_raw, '[^\p{Nd}]', '', 'g'), greatest(length(regexp_replace(key_raw, '[^\p{Nd}]', '', 'g')), 14)::INTEGER, '0') AS key, count(*) AS n_lines, count(DISTINCT list_name) AS n_lists, count(DISTINCT key_raw) AS n_spellings
FROM l GROUP BY 1
