WITH brands(brand, generic) AS (
  VALUES ('ADLYXIN', 'LIXISENATIDE'), ('SOLIQUA', 'LIXISENATIDE'), ('TRULICITY', 'DULAGLUTIDE'),
         ('OZEMPIC', 'SEMAGLUTIDE'), ('RYBELSUS', 'SEMAGLUTIDE'), ('WEGOVY', 'SEMAGLUTIDE'),
         ('VICTOZA', 'LIRAGLUTIDE'), ('XULTOPHY', 'LIRAGLUTIDE'), ('SAXENDA', 'LIRAGLUTIDE'),
         ('BYDUREON', 'EXENATIDE'), ('BYETTA', 'EXENATIDE'), ('MOUNJARO', 'TIRZEPATIDE'),
         ('ZEPBOUND', 'TIRZEPATIDE')
),
glp1 AS (
  SELECT * FROM (SELECT DISTINCT * FROM op_payments) p
  WHERE covered_recipient_npi IS NOT NULL
    AND EXISTS (SELECT 1 FROM brands b WHERE contains(upper(coalesce(p.drug_name_1, '')), b.brand) OR contains(upper(coalesce(p.drug_name_2, '')), b.brand) OR contains(upper(coalesce(p.drug_name_3, '')), b.brand) OR contains(upper(coalesce(p.drug_name_4, '')), b.brand) OR contains(upper(coalesce(p.drug_name_5, '')), b.brand))
),
per AS (
  SELECT covered_recipient_npi AS npi, coalesce(sum(total_amount_usd), 0) AS total_amount,
         count(DISTINCT record_id) AS n_records
  FROM glp1 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, npi ASC) AS INTEGER) AS rank, npi, total_amount, n_records
FROM per ORDER BY total_amount DESC, npi ASC LIMIT 100
