-- Distinct raw document numbers, null as one value.
SELECT DISTINCT numero_perdcomp FROM filing_records
