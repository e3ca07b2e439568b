WITH found AS (
  SELECT prscrbr_npi AS npi, year, 1 AS claim, 0 AS snapshot, 0 AS payment FROM partd_claims
  UNION ALL SELECT npi, year, 0, 1, 0 FROM npi_snapshots
  UNION ALL SELECT covered_recipient_npi, file_year, 0, 0, 1 FROM op_payments
)
SELECT npi, sum(claim) AS n_claims, sum(snapshot) AS n_snapshots, sum(payment) AS n_payments,
       min(year) AS first_year, max(year) AS last_year
FROM found WHERE npi IS NOT NULL GROUP BY npi
