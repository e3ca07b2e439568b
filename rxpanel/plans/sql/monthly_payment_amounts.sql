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
),
dated AS (SELECT *, coalesce(CASE WHEN regexp_matches(date_of_payment, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_of_payment, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(date_of_payment, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN CAST(try_strptime(date_of_payment, '%Y/%m/%d') AS DATE) END) AS payment_date FROM labelled)
SELECT gnrc_name, CAST(date_trunc('month', payment_date) AS DATE) AS month,
       count(DISTINCT record_id) AS n_records, count(DISTINCT covered_recipient_npi) AS n_recipients,
       coalesce(sum(total_amount_usd), 0) AS total_amount
FROM dated WHERE payment_date IS NOT NULL GROUP BY 1, 2
