-- Distinct rows of the serving table.
SELECT DISTINCT * FROM serving_filings
