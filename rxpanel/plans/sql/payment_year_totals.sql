SELECT covered_recipient_npi AS npi, file_year AS year, count(*) AS num_payments,
       coalesce(sum(total_amount_usd), 0) AS total_payment
FROM op_payments GROUP BY 1, 2
