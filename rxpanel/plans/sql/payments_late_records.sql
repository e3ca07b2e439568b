SELECT program_year, file_year, count(DISTINCT record_id) AS n_records,
       coalesce(sum(total_amount_usd), 0) AS total_amount
FROM (SELECT DISTINCT * FROM op_payments) p
WHERE file_year > program_year
GROUP BY program_year, file_year
