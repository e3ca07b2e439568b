WITH pay AS (
  SELECT DISTINCT covered_recipient_npi AS npi, upper(trim(covered_recipient_last_name)) AS name
  FROM op_payments WHERE covered_recipient_npi IS NOT NULL
),
rx AS (
  SELECT DISTINCT prscrbr_npi AS npi, upper(trim(prscrbr_last_org_name)) AS name FROM partd_claims
),
both_ AS (SELECT DISTINCT npi FROM pay WHERE npi IN (SELECT npi FROM rx)),
shared AS (SELECT DISTINCT pay.npi FROM pay JOIN rx ON pay.npi = rx.npi AND pay.name = rx.name)
SELECT b.npi,
       coalesce((SELECT list_sort(list(name)) FROM pay WHERE pay.npi = b.npi AND name IS NOT NULL), []) AS payment_names,
       coalesce((SELECT list_sort(list(name)) FROM rx WHERE rx.npi = b.npi AND name IS NOT NULL), []) AS claim_names
FROM both_ b WHERE b.npi NOT IN (SELECT npi FROM shared)
