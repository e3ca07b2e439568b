SELECT p.npi, p.year, p.gnrc_name, p.brnd_name, p.tot_day_suply, p.tot_benes, p.prscrb_in_partd,
       p.enumeration_date, p.pgender, p.ploczip, coalesce(l.payment_encounter, 0) AS payment_encounter,
       l.num_payments, l.total_payment
FROM {balanced_panel} p
LEFT JOIN {payment_generic_labels} l ON l.npi = p.npi AND l.year = p.year AND l.gnrc_name = p.gnrc_name
WHERE p.gnrc_name IN ('SEMAGLUTIDE', 'DULAGLUTIDE', 'TIRZEPATIDE', 'LIXISENATIDE', 'EXENATIDE')
