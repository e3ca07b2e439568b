WITH codes AS (
  SELECT CASE WHEN length(ndc) < 11 THEN lpad(ndc, 11, '0') ELSE ndc END AS ndc11,
         min(upper(name)) AS generic_name, upper(brand_name) AS brand_name
  FROM ndc_codes GROUP BY 1, 3
),
pcodes AS (
  SELECT s.*, CASE WHEN ndc_raw IS NOT NULL THEN lpad(regexp_extract(ndc_raw, '^([0-9]+)-([0-9]+)-([0-9]+)$', 1), 5, '0') || lpad(regexp_extract(ndc_raw, '^([0-9]+)-([0-9]+)-([0-9]+)$', 2), 4, '0') || lpad(regexp_extract(ndc_raw, '^([0-9]+)-([0-9]+)-([0-9]+)$', 3), 2, '0') END AS ndc11 FROM (SELECT record_id, covered_recipient_npi, date_of_payment, 1 AS slot, ndc_1 AS ndc_raw FROM op_payments WHERE ndc_1 IS NOT NULL UNION ALL SELECT record_id, covered_recipient_npi, date_of_payment, 2 AS slot, ndc_2 AS ndc_raw FROM op_payments WHERE ndc_2 IS NOT NULL UNION ALL SELECT record_id, covered_recipient_npi, date_of_payment, 3 AS slot, ndc_3 AS ndc_raw FROM op_payments WHERE ndc_3 IS NOT NULL UNION ALL SELECT record_id, covered_recipient_npi, date_of_payment, 4 AS slot, ndc_4 AS ndc_raw FROM op_payments WHERE ndc_4 IS NOT NULL UNION ALL SELECT record_id, covered_recipient_npi, date_of_payment, 5 AS slot, ndc_5 AS ndc_raw FROM op_payments WHERE ndc_5 IS NOT NULL) s
),
matched AS (
  SELECT DISTINCT p.record_id, p.covered_recipient_npi, coalesce(CASE WHEN regexp_matches(p.date_of_payment, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(p.date_of_payment, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(p.date_of_payment, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN CAST(try_strptime(p.date_of_payment, '%Y/%m/%d') AS DATE) END) AS payment_date,
         c.generic_name, c.brand_name
  FROM pcodes p JOIN codes c ON p.ndc11 = c.ndc11
),
long AS (
  SELECT covered_recipient_npi AS npi, 'generic' AS category, generic_name AS name, min(payment_date) AS first_payment_date
  FROM matched WHERE covered_recipient_npi IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT covered_recipient_npi AS npi, 'brand' AS category, brand_name AS name, min(payment_date) AS first_payment_date
  FROM matched WHERE covered_recipient_npi IS NOT NULL GROUP BY 1, 2, 3
)
SELECT npi, category, name, first_payment_date FROM long
