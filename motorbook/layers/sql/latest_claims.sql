-- The last delivery of each claim.
SELECT claim_id, policy_id, incident_date, filed_date, claim_amount, status, claim_type, landed_at,
       min(landed_at) OVER (PARTITION BY claim_id) AS first_landed_at
FROM bronze_claims
WHERE claim_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id
    ORDER BY landed_at DESC, policy_id, incident_date, filed_date, claim_amount, status, claim_type)
