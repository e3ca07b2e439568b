WITH brands(brand, generic) AS (
  VALUES ('ADLYXIN', 'LIXISENATIDE'), ('SOLIQUA', 'LIXISENATIDE'), ('TRULICITY', 'DULAGLUTIDE'),
         ('OZEMPIC', 'SEMAGLUTIDE'), ('RYBELSUS', 'SEMAGLUTIDE'), ('WEGOVY', 'SEMAGLUTIDE'),
         ('VICTOZA', 'LIRAGLUTIDE'), ('XULTOPHY', 'LIRAGLUTIDE'), ('SAXENDA', 'LIRAGLUTIDE'),
         ('BYDUREON', 'EXENATIDE'), ('BYETTA', 'EXENATIDE'), ('MOUNJARO', 'TIRZEPATIDE'),
         ('ZEPBOUND', 'TIRZEPATIDE')
),
records AS (SELECT DISTINCT * FROM op_payments),
by_name AS (
  SELECT DISTINCT record_id, generic
  FROM (SELECT record_id, unnest([drug_name_1, drug_name_2, drug_name_3, drug_name_4, drug_name_5]) AS name FROM records)
  JOIN brands ON contains(upper(name), brand)
),
by_code AS (
  SELECT DISTINCT record_id, generic_name AS generic FROM {payments_ndc_matched}
  WHERE generic_name IN (SELECT generic FROM brands)
),
found AS (
  SELECT record_id, generic, n.record_id IS NOT NULL AS name, c.record_id IS NOT NULL AS code
  FROM by_name n FULL JOIN by_code c USING (record_id, generic)
)
SELECT program_year, generic AS gnrc_name, count(*) FILTER (name AND code) AS n_both,
       count(*) FILTER (NOT name) AS n_code_only, count(*) FILTER (NOT code) AS n_name_only,
       count(*) FILTER (name AND code) / count(*) AS agreement,
       coalesce(sum(total_amount_usd) FILTER (NOT name), 0) AS amount_code_only,
       coalesce(sum(total_amount_usd) FILTER (NOT code), 0) AS amount_name_only
FROM found JOIN records USING (record_id)
GROUP BY 1, 2
