WITH five AS (
  SELECT DISTINCT p.record_id, p.covered_recipient_npi AS npi, p.file_year, p.total_amount_usd,
         lpad(left(nullif(a.recipient_zip_code, ''), 5), 5, '0') AS zip
  FROM op_payments p LEFT JOIN op_addresses a USING (record_id)
),
practice AS (
  SELECT DISTINCT npi, year, lpad(left(ploczip, 5), 5, '0') AS zip FROM npi_snapshots WHERE ploczip <> '' AND npi IS NOT NULL
),
compared AS (
  SELECT f.record_id, f.npi, f.file_year, f.total_amount_usd,
         CASE WHEN f.zip IS NULL OR count(p.zip) = 0 THEN 'unknown'
              WHEN bool_or(p.zip = f.zip) THEN 'same_zip'
              WHEN any_value(own.fips) IS NULL OR count(c.fips) = 0 THEN 'no_county'
              WHEN bool_or(c.fips = own.fips) THEN 'same_county' ELSE 'other_county' END AS relation
  FROM five f LEFT JOIN practice p ON p.npi = f.npi AND p.year = f.file_year
  LEFT JOIN {zip_to_county} own ON own.zip = f.zip AND own.year = f.file_year
  LEFT JOIN {zip_to_county} c ON c.zip = p.zip AND c.year = f.file_year
  GROUP BY f.record_id, f.npi, f.file_year, f.total_amount_usd, f.zip
)
SELECT file_year, relation, count(*) AS n_records, count(DISTINCT npi) AS n_recipients, coalesce(sum(total_amount_usd), 0) AS total_amount
FROM compared GROUP BY file_year, relation
