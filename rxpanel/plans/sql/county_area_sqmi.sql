SELECT statefp || countyfp AS fips, year, name, aland * CAST(0.000000386102 AS DOUBLE) AS area_sqmi FROM county_area
