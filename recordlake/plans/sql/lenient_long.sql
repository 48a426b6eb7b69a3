-- Distinct raw company keys read as 64-bit integers.
WITH d AS (SELECT DISTINCT contribuinte_ni FROM filing_records),
t AS (SELECT contribuinte_ni, regexp_replace(contribuinte_ni, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS ni FROM d)
SELECT contribuinte_ni,
       CASE WHEN regexp_matches(ni, '^[+-]?[0-9]+(\.[0-9]*)?$')
            THEN try_cast(regexp_extract(ni, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS cnpj
FROM t
