-- Distinct raw document numbers with their ASCII-digit form.
SELECT numero_perdcomp, regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS cleaned FROM (SELECT DISTINCT numero_perdcomp FROM filing_records)
