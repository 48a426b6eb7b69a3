-- Distinct raw document numbers the audit reports as invalid.
SELECT DISTINCT numero_perdcomp FROM filing_records WHERE (numero_perdcomp IS NULL OR trim(numero_perdcomp, ' ') = '' OR numero_perdcomp = 'null')
