WITH codes AS (
  SELECT CASE WHEN length(ndc) < 11 THEN lpad(ndc, 11, '0') ELSE ndc END AS ndc11,
         min(upper(name)) AS generic_name, upper(brand_name) AS brand_name
  FROM ndc_codes GROUP BY 1, 3
)
SELECT ndc11, list_sort(list(DISTINCT generic_name)) AS generics
FROM codes GROUP BY ndc11 HAVING count(DISTINCT generic_name) >= 2
