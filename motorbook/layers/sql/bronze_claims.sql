-- Every claim record, typed and flagged.
WITH typed AS (
    SELECT claim_id, policy_id, incident.incident_value AS incident_date, filed.value AS filed_date,
           try_cast(claim_amount AS DOUBLE) AS claim_amount, upper(status) AS status,
           upper(claim_type) AS claim_type, timezone('UTC', landed_at) AS landed_at
    FROM raw_claims
    LEFT JOIN read_dates incident ON incident.text = incident_date
    LEFT JOIN read_dates filed ON filed.text = filed_date
)
SELECT *,
       count(*) OVER (PARTITION BY claim_id) > 1 AS is_duplicate_claim,
       claim_amount < 0 AS invalid_claim_amount,
       incident_date IS NULL AND filed_date IS NOT NULL AS invalid_incident_date
FROM typed
