WITH p AS (SELECT *, coalesce(CASE WHEN regexp_matches(date_of_payment, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_of_payment, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(date_of_payment, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN CAST(try_strptime(date_of_payment, '%Y/%m/%d') AS DATE) END) AS d FROM op_payments)
SELECT record_id, file_year, 'npi_missing' AS reason FROM p WHERE covered_recipient_npi IS NULL
UNION ALL SELECT record_id, file_year, 'date_invalid' FROM p WHERE d IS NULL
UNION ALL SELECT record_id, file_year, 'amount_missing' FROM p WHERE total_amount_usd IS NULL
UNION ALL SELECT record_id, file_year, 'amount_negative' FROM p WHERE total_amount_usd < 0
UNION ALL SELECT record_id, file_year, 'year_mismatch' FROM p WHERE year(d) <> program_year
