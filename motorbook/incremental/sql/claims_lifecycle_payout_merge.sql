-- The claim rows that have payments landed since mid-2025, without and with those payments.
WITH payments AS (
    SELECT claim_id,
           coalesce(sum(amount_paid) FILTER (landed_at < TIMESTAMP '2025-07-01'), 0) AS old_total_paid,
           coalesce(sum(amount_paid), 0) AS new_total_paid,
           max(payment_date) FILTER (landed_at < TIMESTAMP '2025-07-01') AS old_last_payment_date,
           max(payment_date) AS new_last_payment_date
    FROM bronze_payouts
    GROUP BY claim_id
    HAVING max(landed_at) >= TIMESTAMP '2025-07-01'
)
SELECT claim_id, policy_id,
       if(status = 'CLOSED' AND old_last_payment_date > filed_date, 'REOPENED', coalesce(status, 'OPEN')) AS old_status,
       if(status = 'CLOSED' AND new_last_payment_date > filed_date, 'REOPENED', coalesce(status, 'OPEN')) AS new_status,
       payments.* EXCLUDE (claim_id)
FROM bronze_claims JOIN fact_policy_risk_profile USING (policy_id) JOIN payments USING (claim_id)
