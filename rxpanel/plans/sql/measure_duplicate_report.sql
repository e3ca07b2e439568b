SELECT state_desc, location_name, measure, year, count(*) AS n_rows,
       count(DISTINCT data_value) AS n_values, count(DISTINCT data_value) > 1 AS conflicting
FROM county_measures
GROUP BY state_desc, location_name, measure, year
HAVING count(*) >= 2
