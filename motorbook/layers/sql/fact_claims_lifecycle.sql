-- Claims with their policies, their payments and their status.
SELECT c.* REPLACE (
           if(status = 'CLOSED' AND last_payment_date > filed_date, 'REOPENED', coalesce(status, 'OPEN')) AS status),
       p.* EXCLUDE (policy_id, landed_at),
       coalesce(total_amount_paid, 0) AS total_amount_paid,
       last_payment_date,
       coalesce(incident_date >= start_date AND (end_date IS NULL OR incident_date <= end_date), false)
           AS is_valid_claim
FROM bronze_claims c
JOIN fact_policy_risk_profile p ON p.policy_id = c.policy_id
LEFT JOIN payout_rollup paid ON paid.claim_id = c.claim_id
