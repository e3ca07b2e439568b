WITH brands(brand, generic) AS (
  VALUES ('ADLYXIN', 'LIXISENATIDE'), ('SOLIQUA', 'LIXISENATIDE'), ('TRULICITY', 'DULAGLUTIDE'),
         ('OZEMPIC', 'SEMAGLUTIDE'), ('RYBELSUS', 'SEMAGLUTIDE'), ('WEGOVY', 'SEMAGLUTIDE'),
         ('VICTOZA', 'LIRAGLUTIDE'), ('XULTOPHY', 'LIRAGLUTIDE'), ('SAXENDA', 'LIRAGLUTIDE'),
         ('BYDUREON', 'EXENATIDE'), ('BYETTA', 'EXENATIDE'), ('MOUNJARO', 'TIRZEPATIDE'),
         ('ZEPBOUND', 'TIRZEPATIDE')
),
types AS (
  SELECT prscrbr_npi AS npi, prscrbr_type AS specialty
  FROM (SELECT DISTINCT * FROM partd_claims) WHERE prscrbr_type IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY prscrbr_npi ORDER BY count(*) DESC, prscrbr_type) = 1
),
labelled AS (
  SELECT DISTINCT p.record_id, p.covered_recipient_npi AS npi, p.program_year, p.nature_of_payment, p.total_amount_usd,
         t.specialty, b.generic AS gnrc_name
  FROM op_payments p JOIN brands b ON contains(upper(concat_ws(' # ', drug_name_1, drug_name_2, drug_name_3, drug_name_4, drug_name_5)), b.brand)
  LEFT JOIN types t ON t.npi = p.covered_recipient_npi
),
levels AS (
  SELECT gnrc_name, program_year, nature_of_payment, specialty, false AS all_generics, grouping(program_year) = 1 AS all_years,
         grouping(nature_of_payment) = 1 AS all_natures, grouping(specialty) = 1 AS all_specialties,
         count(DISTINCT record_id) AS n_records, count(DISTINCT npi) AS n_recipients, coalesce(sum(total_amount_usd), 0) AS total_amount
  FROM labelled GROUP BY gnrc_name, CUBE (program_year, nature_of_payment, specialty)
  UNION ALL
  SELECT NULL, program_year, nature_of_payment, specialty, true, grouping(program_year) = 1, grouping(nature_of_payment) = 1,
         grouping(specialty) = 1, count(*), count(DISTINCT npi), coalesce(sum(total_amount_usd), 0)
  FROM (SELECT DISTINCT * EXCLUDE gnrc_name FROM labelled) GROUP BY CUBE (program_year, nature_of_payment, specialty)
)
SELECT * FROM levels WHERE n_records > 0
