SELECT record_id, date_of_payment, coalesce(CASE WHEN regexp_matches(date_of_payment, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_of_payment, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(date_of_payment, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN CAST(try_strptime(date_of_payment, '%Y/%m/%d') AS DATE) END) AS payment_date,
       CASE WHEN CASE WHEN regexp_matches(date_of_payment, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_of_payment, '%m/%d/%Y') AS DATE) END IS NOT NULL THEN 'mdy' WHEN CASE WHEN regexp_matches(date_of_payment, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN CAST(try_strptime(date_of_payment, '%Y/%m/%d') AS DATE) END IS NOT NULL THEN 'ymd' END AS layout
FROM op_payments
