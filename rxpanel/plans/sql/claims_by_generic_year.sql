WITH extract AS (
  SELECT prscrbr_npi AS npi, year, brnd_name,
         replace(replace(replace(upper(gnrc_name), 'EXENATIDE MICROSPHERES', 'EXENATIDE'), 'INSULIN GLARGINE/LIXISENATIDE', 'LIXISENATIDE'), 'INSULIN DEGLUDEC/LIRAGLUTIDE', 'LIRAGLUTIDE') AS gnrc_name,
         prscrbr_type, prscrbr_last_org_name, prscrbr_first_name, prscrbr_city, prscrbr_state_abrvtn,
         CASE WHEN regexp_matches(trim(tot_clms), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(tot_clms) AS DOUBLE) END AS tot_clms,
         CASE WHEN regexp_matches(trim(tot_day_suply), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(tot_day_suply) AS DOUBLE) END AS tot_day_suply,
         CASE WHEN regexp_matches(trim(tot_benes), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(tot_benes) AS DOUBLE) END AS tot_benes
  FROM (SELECT DISTINCT * FROM partd_claims) d
  WHERE upper(gnrc_name) LIKE '%LIXISENATIDE%' OR upper(gnrc_name) LIKE '%DULAGLUTIDE%' OR upper(gnrc_name) LIKE '%SEMAGLUTIDE%' OR upper(gnrc_name) LIKE '%LIRAGLUTIDE%' OR upper(gnrc_name) LIKE '%EXENATIDE%' OR upper(gnrc_name) LIKE '%TIRZEPATIDE%'
)
SELECT gnrc_name, year, count(*) AS n_rows, count(DISTINCT npi) AS n_prescribers,
       coalesce(sum(tot_clms), 0) AS total_claims, coalesce(sum(tot_day_suply), 0) AS total_day_supply
FROM extract GROUP BY gnrc_name, year
