-- Normalised key of every counted line.
WITH l AS (SELECT line_id, list_name, line_no, line, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS key_raw FROM key_lines WHERE regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') <> '')
SELECT line_id, lpad(regexp_replace(key_raw, '[^\p{Nd}]', '', 'g'), greatest(length(regexp_replace(key_raw, '[^\p{Nd}]', '', 'g')), 14)::INTEGER, '0') AS key FROM l
