-- Silver rows whose document number keeps at least one ASCII digit.
SELECT * FROM filing_records WHERE coalesce(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') <> ''
