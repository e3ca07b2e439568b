WITH dated AS (
  SELECT DISTINCT p.record_id, p.covered_recipient_npi AS npi, d.payment_date,
         year(d.payment_date) * 12 + month(d.payment_date) AS paid
  FROM op_payments p JOIN (SELECT DISTINCT record_id, payment_date FROM {payment_date_parse}) d USING (record_id)
),
-- Of several snapshots in a month, the greatest by its attributes counts, nulls lowest.
ranked AS (
  SELECT d.*, s.year, s.month, s.classification, s.pcredential, s.ploczip, s.year * 12 + s.month AS seen,
         row_number() OVER (PARTITION BY d.record_id ORDER BY s.year * 12 + s.month DESC NULLS LAST, s.classification DESC NULLS LAST,
                            s.pcredential DESC NULLS LAST, s.ploczip DESC NULLS LAST) AS place
  FROM dated d LEFT JOIN npi_snapshots s ON s.npi = d.npi AND s.month BETWEEN 1 AND 12 AND s.year * 12 + s.month <= d.paid
)
SELECT record_id, npi, payment_date, year AS snapshot_year, month AS snapshot_month, paid - seen AS months_old,
       classification, pcredential, ploczip
FROM ranked WHERE place = 1
