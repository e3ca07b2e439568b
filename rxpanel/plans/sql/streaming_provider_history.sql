WITH months AS (
  SELECT npi, year * 100 + month AS period, lpad(left(nullif(ploczip, ''), 5), 5, '0') AS zip, pcredential, taxonomy_code
  FROM npi_snapshots WHERE month BETWEEN 1 AND 12
  QUALIFY row_number() OVER (PARTITION BY npi, year, month ORDER BY lpad(left(nullif(ploczip, ''), 5), 5, '0') NULLS LAST,
                             pcredential NULLS LAST, taxonomy_code NULLS LAST) = 1
),
starts AS (
  SELECT * FROM months
  WINDOW w AS (PARTITION BY npi ORDER BY period)
  QUALIFY row_number() OVER w = 1 OR zip IS DISTINCT FROM lag(zip) OVER w OR pcredential IS DISTINCT FROM lag(pcredential) OVER w
       OR taxonomy_code IS DISTINCT FROM lag(taxonomy_code) OVER w
)
SELECT npi, period AS from_yyyymm, lead(period) OVER (PARTITION BY npi ORDER BY period) AS until_yyyymm, zip, pcredential, taxonomy_code
FROM starts
