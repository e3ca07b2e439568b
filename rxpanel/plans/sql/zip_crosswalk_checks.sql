SELECT zip, year, n_counties, res_ratio_sum,
       CASE WHEN abs(res_ratio_sum - 1) > 0.001 THEN 'ratio_off'
            WHEN n_counties > 1 AND abs(res_ratio_sum - 1) <= 0.001 THEN 'split'
            ELSE 'ok' END AS flag
FROM (SELECT zip, year, count(DISTINCT county_fips) AS n_counties, sum(res_ratio) AS res_ratio_sum
      FROM zip_county GROUP BY zip, year) g
