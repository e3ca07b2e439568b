WITH brands(brand, generic) AS (
  VALUES ('ADLYXIN', 'LIXISENATIDE'), ('SOLIQUA', 'LIXISENATIDE'), ('TRULICITY', 'DULAGLUTIDE'),
         ('OZEMPIC', 'SEMAGLUTIDE'), ('RYBELSUS', 'SEMAGLUTIDE'), ('WEGOVY', 'SEMAGLUTIDE'),
         ('VICTOZA', 'LIRAGLUTIDE'), ('XULTOPHY', 'LIRAGLUTIDE'), ('SAXENDA', 'LIRAGLUTIDE'),
         ('BYDUREON', 'EXENATIDE'), ('BYETTA', 'EXENATIDE'), ('MOUNJARO', 'TIRZEPATIDE'),
         ('ZEPBOUND', 'TIRZEPATIDE')
),
totals AS (
  SELECT covered_recipient_npi AS npi, file_year AS year, count(*) AS num_payments,
         coalesce(sum(total_amount_usd), 0) AS total_payment
  FROM op_payments GROUP BY 1, 2
),
kept AS (
  SELECT covered_recipient_npi AS npi, file_year AS year,
         upper(drug_name_1) AS drug_name_1, upper(drug_name_2) AS drug_name_2,
         upper(drug_name_3) AS drug_name_3, upper(drug_name_4) AS drug_name_4,
         upper(arg_min_null(drug_name_5, record_id)) AS drug_name_5
  FROM op_payments
  GROUP BY covered_recipient_npi, file_year, op_payments.drug_name_1, op_payments.drug_name_2,
           op_payments.drug_name_3, op_payments.drug_name_4
)
SELECT DISTINCT p.npi, p.year, b.generic AS gnrc_name, 1 AS payment_encounter, t.num_payments, t.total_payment
FROM kept p JOIN brands b ON contains(upper(coalesce(p.drug_name_1, '')), b.brand) OR contains(upper(coalesce(p.drug_name_2, '')), b.brand) OR contains(upper(coalesce(p.drug_name_3, '')), b.brand) OR contains(upper(coalesce(p.drug_name_4, '')), b.brand) OR contains(upper(coalesce(p.drug_name_5, '')), b.brand)
JOIN totals t ON t.npi IS NOT DISTINCT FROM p.npi AND t.year = p.year
