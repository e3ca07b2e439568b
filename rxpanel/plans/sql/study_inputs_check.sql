WITH found AS (
  SELECT 'partd_claims' AS source, year, count(*) AS n_rows, count(DISTINCT (prscrbr_npi, brnd_name, gnrc_name)) AS n_keys FROM partd_claims GROUP BY year
  UNION ALL SELECT 'npi_snapshots', year, count(*), count(DISTINCT (npi, month)) FROM npi_snapshots GROUP BY year
  UNION ALL SELECT 'op_payments', file_year, count(*), count(DISTINCT record_id) FROM op_payments GROUP BY file_year
  UNION ALL SELECT 'county_rankings', year, count(*), count(DISTINCT fips) FROM county_rankings GROUP BY year
  UNION ALL SELECT 'zip_county', year, count(*), count(DISTINCT (zip, county_fips)) FROM zip_county GROUP BY year
  UNION ALL SELECT 'county_area', year, count(*), count(DISTINCT (statefp, countyfp)) FROM county_area GROUP BY year
  UNION ALL SELECT 'county_measures', year, count(*), count(DISTINCT (state_desc, location_name, measure)) FROM county_measures GROUP BY year
),
needed AS (
  SELECT s.source, y.year FROM (VALUES ('partd_claims', 2017, 2023), ('npi_snapshots', 2017, 2024), ('op_payments', 2018, 2023),
    ('county_rankings', 2018, 2022), ('zip_county', 2018, 2022), ('county_area', 2018, 2022), ('county_measures', 2018, 2022)) s(source, a, b),
    unnest(range(s.a, s.b + 1)) AS y(year)
)
SELECT coalesce(f.source, n.source) AS source, coalesce(f.year, n.year) AS year, coalesce(n_rows, 0) AS n_rows, coalesce(n_keys, 0) AS n_keys,
       CASE WHEN f.source IS NULL THEN 'missing' WHEN n.source IS NULL THEN 'unexpected' WHEN n_keys < n_rows THEN 'repeats' ELSE 'ok' END AS status
FROM found f FULL JOIN needed n ON n.source = f.source AND n.year = f.year
