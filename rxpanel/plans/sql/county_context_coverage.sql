WITH places AS (
  SELECT DISTINCT npi, year, lpad(left(ploczip, 5), 5, '0') AS zip FROM {panel_with_payments} WHERE ploczip <> ''
)
SELECT p.year,
       CASE WHEN p.year NOT BETWEEN 2018 AND 2022 THEN 'year_outside'
            WHEN z.zip IS NULL THEN 'zip_unknown'
            WHEN coalesce(c.percent_obesity, c.percent_diagnosed_diabetes, c.percent_lack_healthinsurance_18to64,
                          c.percent_visit_doctor_for_checkup_in_year) IS NULL THEN 'no_measures'
            ELSE 'ok' END AS reason,
       count(*) AS n_rows
FROM places p
LEFT JOIN {zip_to_county} z ON z.zip = p.zip AND z.year = p.year
LEFT JOIN {county_context} c ON c.zip = p.zip AND c.year = p.year
GROUP BY 1, 2
