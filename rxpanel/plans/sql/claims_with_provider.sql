WITH latest AS (
  SELECT * FROM npi_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY npi, year
    ORDER BY month DESC NULLS LAST, taxonomy_code DESC NULLS LAST, "grouping" DESC NULLS LAST,
             classification DESC NULLS LAST, specialization DESC NULLS LAST, pgender DESC NULLS LAST,
             ploczip DESC NULLS LAST, pcredential DESC NULLS LAST, enumeration_date DESC NULLS LAST) = 1
)
SELECT c.*, s.taxonomy_code, s.classification, s.pgender, s.ploczip, s.pcredential, s.enumeration_date,
       1 AS prscrb_in_partd
FROM {glp1_claims_extract} c LEFT JOIN latest s ON s.npi = c.npi AND s.year = c.year
