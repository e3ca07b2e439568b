WITH lags AS (
  SELECT p.npi, p.name AS gnrc_name, p.first_payment_date, min(c.year) AS first_rx_year
  FROM {first_payment_long} p JOIN {glp1_claims_extract} c ON c.npi = p.npi AND c.gnrc_name = p.name
  WHERE p.category = 'generic' AND p.first_payment_date IS NOT NULL
    AND p.name IN ('LIXISENATIDE', 'DULAGLUTIDE', 'SEMAGLUTIDE', 'LIRAGLUTIDE', 'EXENATIDE', 'TIRZEPATIDE')
  GROUP BY 1, 2, 3
)
SELECT *, first_rx_year - year(first_payment_date) AS lag_years,
       count(*) OVER (PARTITION BY gnrc_name, first_rx_year - year(first_payment_date)) AS n_providers
FROM lags
