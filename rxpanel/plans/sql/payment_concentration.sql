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
  SELECT program_year, covered_recipient_npi AS npi, coalesce(sum(total_amount_usd), 0) AS total
  FROM glp1 GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY program_year ORDER BY total DESC, npi) AS rk FROM per
)
SELECT program_year, count(*) AS n_recipients, sum(total) AS total_amount,
       CASE WHEN sum(total) <> 0 THEN sum(total) FILTER (WHERE rk = 1) / sum(total) END AS top1_share,
       CASE WHEN sum(total) <> 0 THEN sum(total) FILTER (WHERE rk <= 10) / sum(total) END AS top10_share
FROM ranked GROUP BY program_year
