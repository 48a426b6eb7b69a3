-- Silver rows whose document number the audit reports as invalid.
SELECT * FROM filing_records WHERE (numero_perdcomp IS NULL OR trim(numero_perdcomp, ' ') = '' OR numero_perdcomp = 'null')
