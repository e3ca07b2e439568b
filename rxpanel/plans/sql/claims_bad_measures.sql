SELECT prscrbr_npi, year, brnd_name, gnrc_name, 'tot_clms' AS "column",
       CASE WHEN tot_clms IS NULL OR trim(tot_clms) = '' THEN 'missing' ELSE 'not_number' END AS problem,
       tot_clms AS raw_value
FROM partd_claims
WHERE tot_clms IS NULL OR trim(tot_clms) = '' OR NOT regexp_matches(trim(tot_clms), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
UNION ALL
SELECT prscrbr_npi, year, brnd_name, gnrc_name, 'tot_day_suply' AS "column",
       CASE WHEN tot_day_suply IS NULL OR trim(tot_day_suply) = '' THEN 'missing' ELSE 'not_number' END AS problem,
       tot_day_suply AS raw_value
FROM partd_claims
WHERE tot_day_suply IS NULL OR trim(tot_day_suply) = '' OR NOT regexp_matches(trim(tot_day_suply), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
