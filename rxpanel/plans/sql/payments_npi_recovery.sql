SELECT r.record_id, count(DISTINCT c.prscrbr_npi) AS n_candidates,
       CASE WHEN count(DISTINCT c.prscrbr_npi) = 1 THEN min(c.prscrbr_npi) END AS npi
FROM op_payments r LEFT JOIN partd_claims c
  ON upper(trim(c.prscrbr_first_name)) = upper(trim(r.covered_recipient_first_name))
 AND upper(trim(c.prscrbr_last_org_name)) = upper(trim(r.covered_recipient_last_name))
 AND trim(c.prscrbr_first_name) <> '' AND trim(c.prscrbr_last_org_name) <> ''
WHERE r.covered_recipient_npi IS NULL
GROUP BY 1
