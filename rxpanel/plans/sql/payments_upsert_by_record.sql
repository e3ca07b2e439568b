SELECT DISTINCT record_id, covered_recipient_npi, total_amount_usd, date_of_payment, drug_name_1,
       program_year, publication_date, file_year
FROM op_payments o
WHERE file_year = (SELECT max(file_year) FROM op_payments i WHERE i.record_id = o.record_id)
