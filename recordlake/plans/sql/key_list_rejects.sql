-- Counted lines that cannot name a 14-digit key, with the first reason.
WITH l AS (SELECT line_id, list_name, line_no, line, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS key_raw FROM key_lines WHERE regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') <> ''),
r AS (SELECT *, regexp_replace(key_raw, '[^\p{Nd}]', '', 'g') AS digits FROM l)
SELECT line_id, list_name, line,
       CASE WHEN regexp_matches(digits, '[^0-9]') THEN 'non_ascii_digit'
            WHEN digits = '' THEN 'no_digits'
            WHEN length(digits) > 14 THEN 'too_long' END AS reason
FROM r
WHERE regexp_matches(digits, '[^0-9]') OR digits = '' OR length(digits) > 14
