SELECT DISTINCT prscrbr_npi, year, prscrbr_type, prscrbr_last_org_name, prscrbr_first_name,
       prscrbr_city, prscrbr_state_abrvtn, brnd_name, gnrc_name, tot_clms, tot_day_suply, tot_benes
FROM partd_claims
