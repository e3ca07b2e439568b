SELECT state_desc AS state, location_name AS county, year,
       max(CASE WHEN measure = 'Adult obesity prevalence' THEN data_value END) AS percent_obesity,
       max(CASE WHEN measure = 'Diagnosed diabetes, adults' THEN data_value END) AS percent_diagnosed_diabetes,
       max(CASE WHEN measure = 'No health insurance, ages 18-64' THEN data_value END) AS percent_lack_healthinsurance_18to64,
       max(CASE WHEN measure = 'Routine checkup within past year' THEN data_value END) AS percent_visit_doctor_for_checkup_in_year
FROM county_measures GROUP BY 1, 2, 3
