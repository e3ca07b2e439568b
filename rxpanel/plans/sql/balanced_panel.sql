WITH claims AS (
  SELECT *, coalesce(TRY_CAST(nullif(split_part(enumeration_date, '/', 3), '') AS DOUBLE), 2018) AS enu_year
  FROM {claims_with_provider}
),
grid AS (
  SELECT n.npi, y.year, g.gnrc_name
  FROM (SELECT npi, min(enu_year) AS start FROM claims GROUP BY npi) n
  JOIN (SELECT unnest(range(2018, 2024)) AS year) y ON y.year >= n.start
  CROSS JOIN (SELECT DISTINCT gnrc_name FROM claims) g
),
joined AS (
  SELECT g.npi, g.year, g.gnrc_name, c.* EXCLUDE (npi, year, gnrc_name)
  FROM grid g LEFT JOIN claims c ON c.npi = g.npi AND c.year = g.year AND c.gnrc_name = g.gnrc_name
)
SELECT npi, CAST(year AS INTEGER) AS year, gnrc_name, brnd_name, coalesce(tot_day_suply, 0) AS tot_day_suply,
       tot_benes, coalesce(prscrb_in_partd, 0) AS prscrb_in_partd,
       coalesce(last_value(prscrbr_type IGNORE NULLS) OVER down, first_value(prscrbr_type IGNORE NULLS) OVER up) AS prscrbr_type,
       coalesce(last_value(prscrbr_last_org_name IGNORE NULLS) OVER down, first_value(prscrbr_last_org_name IGNORE NULLS) OVER up) AS prscrbr_last_org_name,
       coalesce(last_value(prscrbr_first_name IGNORE NULLS) OVER down, first_value(prscrbr_first_name IGNORE NULLS) OVER up) AS prscrbr_first_name,
       coalesce(last_value(prscrbr_city IGNORE NULLS) OVER down, first_value(prscrbr_city IGNORE NULLS) OVER up) AS prscrbr_city,
       coalesce(last_value(enumeration_date IGNORE NULLS) OVER down, first_value(enumeration_date IGNORE NULLS) OVER up) AS enumeration_date,
       coalesce(last_value(enu_year IGNORE NULLS) OVER down, first_value(enu_year IGNORE NULLS) OVER up) AS enu_year,
       pgender, ploczip
FROM joined
WINDOW down AS (PARTITION BY npi, gnrc_name ORDER BY year, brnd_name NULLS LAST, tot_day_suply NULLS LAST, prscrbr_type NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       up AS (PARTITION BY npi, gnrc_name ORDER BY year, brnd_name NULLS LAST, tot_day_suply NULLS LAST, prscrbr_type NULLS LAST
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
