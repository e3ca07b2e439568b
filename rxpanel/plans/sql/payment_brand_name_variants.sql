WITH brands(brand, generic) AS (
  VALUES ('ADLYXIN', 'LIXISENATIDE'), ('SOLIQUA', 'LIXISENATIDE'), ('TRULICITY', 'DULAGLUTIDE'),
         ('OZEMPIC', 'SEMAGLUTIDE'), ('RYBELSUS', 'SEMAGLUTIDE'), ('WEGOVY', 'SEMAGLUTIDE'),
         ('VICTOZA', 'LIRAGLUTIDE'), ('XULTOPHY', 'LIRAGLUTIDE'), ('SAXENDA', 'LIRAGLUTIDE'),
         ('BYDUREON', 'EXENATIDE'), ('BYETTA', 'EXENATIDE'), ('MOUNJARO', 'TIRZEPATIDE'),
         ('ZEPBOUND', 'TIRZEPATIDE')
),
names AS (SELECT drug_name_1 AS raw_name FROM op_payments WHERE drug_name_1 IS NOT NULL UNION ALL SELECT drug_name_2 AS raw_name FROM op_payments WHERE drug_name_2 IS NOT NULL UNION ALL SELECT drug_name_3 AS raw_name FROM op_payments WHERE drug_name_3 IS NOT NULL UNION ALL SELECT drug_name_4 AS raw_name FROM op_payments WHERE drug_name_4 IS NOT NULL UNION ALL SELECT drug_name_5 AS raw_name FROM op_payments WHERE drug_name_5 IS NOT NULL),
counted AS (SELECT raw_name, count(*) AS n_slots FROM names GROUP BY raw_name)
SELECT c.raw_name, min(b.brand) AS brand, c.raw_name = min(b.brand) AS exact_match, c.n_slots
FROM counted c JOIN brands b ON contains(upper(c.raw_name), b.brand)
GROUP BY c.raw_name, c.n_slots
