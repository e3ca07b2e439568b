SELECT z.zip, z.year, z.fips, r.state, r.county, r.population, r.pct_rural, r.pct_nh_white, a.area_sqmi,
       m.percent_obesity, m.percent_diagnosed_diabetes, m.percent_lack_healthinsurance_18to64,
       m.percent_visit_doctor_for_checkup_in_year
FROM {zip_to_county} z
JOIN (SELECT DISTINCT * FROM county_rankings) r ON r.fips = z.fips AND r.year = z.year
LEFT JOIN (SELECT DISTINCT fips, year, area_sqmi FROM {county_area_sqmi}) a ON a.fips = z.fips AND a.year = z.year
LEFT JOIN {county_measures_wide} m ON m.year = z.year AND m.state = r.state AND m.county = r.county
WHERE z.year BETWEEN 2018 AND 2022
