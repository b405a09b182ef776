-- Claims whose incident date differs between the stored and the repaired reading.
SELECT claim_id, policy_id, text AS raw_text, incident_value AS stored_date, repaired_value AS repaired_date
FROM raw_claims JOIN read_dates ON text = incident_date
WHERE incident_value IS DISTINCT FROM repaired_value
