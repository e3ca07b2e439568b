SELECT npi, year, month, 'zip' AS "check", ploczip AS raw_value FROM npi_snapshots
WHERE ploczip IS NULL OR NOT regexp_matches(ploczip, '^[0-9]{5}([0-9]{4})?$')
UNION ALL
SELECT npi, year, month, 'gender', pgender FROM npi_snapshots
WHERE pgender IS NULL OR pgender NOT IN ('M', 'F')
UNION ALL
SELECT npi, year, month, 'month', CAST(month AS VARCHAR) FROM npi_snapshots
WHERE month IS NULL OR month NOT BETWEEN 1 AND 12
UNION ALL
SELECT npi, year, month, 'enumeration_date', enumeration_date FROM npi_snapshots
WHERE enumeration_date IS NULL
   OR NOT regexp_matches(enumeration_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
   OR try_strptime(enumeration_date, '%m/%d/%Y') IS NULL
