-- Silver promoted from bronze unchanged.
SELECT * FROM filing_records
