-- Listed keys against silver company keys.
WITH l AS (SELECT line_id, list_name, line_no, line, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS key_raw FROM key_lines WHERE regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') <> ''),
k AS (SELECT DISTINCT lpad(regexp_replace(key_raw, '[^\p{Nd}]', '', 'g'), greatest(length(regexp_replace(key_raw, '[^\p{Nd}]', '', 'g')), 14)::INTEGER, '0') AS key FROM l),
f AS (SELECT lpad(regexp_replace(regexp_replace(contribuinte_ni, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '[^\p{Nd}]', '', 'g'), greatest(length(regexp_replace(regexp_replace(contribuinte_ni, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'), '[^\p{Nd}]', '', 'g')), 14)::INTEGER, '0') AS key, count(*) AS n FROM filing_records
      WHERE contribuinte_ni IS NOT NULL GROUP BY 1)
SELECT coalesce(k.key, f.key) AS key, k.key IS NOT NULL AS in_list, coalesce(f.n, 0) AS n_filing_rows
FROM k FULL OUTER JOIN f ON k.key = f.key
