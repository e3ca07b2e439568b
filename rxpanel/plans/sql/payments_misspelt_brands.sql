WITH brands(brand, gnrc_name) AS (
  VALUES ('ADLYXIN', 'LIXISENATIDE'), ('SOLIQUA', 'LIXISENATIDE'), ('TRULICITY', 'DULAGLUTIDE'),
         ('OZEMPIC', 'SEMAGLUTIDE'), ('RYBELSUS', 'SEMAGLUTIDE'), ('WEGOVY', 'SEMAGLUTIDE'),
         ('VICTOZA', 'LIRAGLUTIDE'), ('XULTOPHY', 'LIRAGLUTIDE'), ('SAXENDA', 'LIRAGLUTIDE'),
         ('BYDUREON', 'EXENATIDE'), ('BYETTA', 'EXENATIDE'), ('MOUNJARO', 'TIRZEPATIDE'),
         ('ZEPBOUND', 'TIRZEPATIDE')
),
named AS (
  SELECT DISTINCT record_id, delivery, covered_recipient_npi AS npi,
         upper(concat_ws(' # ', drug_name_1, drug_name_2, drug_name_3, drug_name_4, drug_name_5)) AS names
  FROM (SELECT *, NULL AS delivery FROM op_payments UNION ALL BY NAME SELECT * FROM op_refresh)
),
near AS (
  SELECT n.*, b.brand, b.gnrc_name, w.word, levenshtein(w.word, b.brand) AS edits
  FROM named n, unnest(regexp_extract_all(n.names, '[A-Z]+')) AS w(word), brands b
  WHERE levenshtein(w.word, b.brand) BETWEEN 1 AND 2
    AND NOT EXISTS (SELECT 1 FROM brands c WHERE c.gnrc_name = b.gnrc_name AND contains(n.names, c.brand))
)
SELECT record_id, delivery, brand, gnrc_name, npi, word, edits FROM near
QUALIFY row_number() OVER (PARTITION BY record_id, delivery, brand ORDER BY edits, word) = 1
