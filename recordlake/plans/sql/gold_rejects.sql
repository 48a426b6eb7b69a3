-- Distinct raw numbers gold drops, reported or silent, with their rows.
SELECT numero_perdcomp,
       CASE WHEN (numero_perdcomp IS NULL OR trim(numero_perdcomp, ' ') = '' OR numero_perdcomp = 'null') THEN 'reported_invalid' ELSE 'silent' END AS reason,
       count(*) AS n_rows
FROM filing_records
WHERE coalesce(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') = ''
GROUP BY numero_perdcomp
