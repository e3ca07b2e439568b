WITH brands(brand, generic) AS (
  VALUES ('ADLYXIN', 'LIXISENATIDE'), ('SOLIQUA', 'LIXISENATIDE'), ('TRULICITY', 'DULAGLUTIDE'),
         ('OZEMPIC', 'SEMAGLUTIDE'), ('RYBELSUS', 'SEMAGLUTIDE'), ('WEGOVY', 'SEMAGLUTIDE'),
         ('VICTOZA', 'LIRAGLUTIDE'), ('XULTOPHY', 'LIRAGLUTIDE'), ('SAXENDA', 'LIRAGLUTIDE'),
         ('BYDUREON', 'EXENATIDE'), ('BYETTA', 'EXENATIDE'), ('MOUNJARO', 'TIRZEPATIDE'),
         ('ZEPBOUND', 'TIRZEPATIDE')
),
labelled AS (
  SELECT DISTINCT p.*, b.generic AS gnrc_name
  FROM (SELECT DISTINCT * FROM op_payments) p JOIN brands b ON contains(upper(coalesce(p.drug_name_1, '')), b.brand) OR contains(upper(coalesce(p.drug_name_2, '')), b.brand) OR contains(upper(coalesce(p.drug_name_3, '')), b.brand) OR contains(upper(coalesce(p.drug_name_4, '')), b.brand) OR contains(upper(coalesce(p.drug_name_5, '')), b.brand)
)
SELECT nature_of_payment, gnrc_name, program_year, count(DISTINCT record_id) AS n_records,
       coalesce(sum(total_amount_usd), 0) AS total_amount
FROM labelled GROUP BY 1, 2, 3
