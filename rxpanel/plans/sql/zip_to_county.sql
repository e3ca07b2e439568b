SELECT z.zip, z.year, min(z.county_fips) AS fips
FROM zip_county z
WHERE EXISTS (SELECT 1 FROM county_rankings r WHERE r.fips = z.county_fips AND r.year = z.year)
GROUP BY z.zip, z.year
