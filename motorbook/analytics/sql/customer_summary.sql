-- One profile per customer.
WITH policies AS (
    SELECT p.*, risk_score,
           (SELECT count(*) FROM latest_claims c WHERE c.policy_id = p.policy_id) AS claims,
           (SELECT sum(amount_paid) FROM latest_claims c JOIN bronze_payouts USING (claim_id)
            WHERE c.policy_id = p.policy_id) AS paid
    FROM latest_policies p LEFT JOIN policy_risk USING (policy_id)
)
SELECT customer_id, count(policy_id) AS policy_count, count(DISTINCT vehicle_id) AS vehicle_count,
       min(start_date) AS first_start_date,
       coalesce(sum(premium_amount) FILTER (premium_amount > 0), 0) AS total_premium,
       coalesce(sum(claims), 0)::BIGINT AS claim_count, coalesce(sum(paid), 0) AS total_paid,
       coalesce(max(risk_score), 0) AS max_risk_score
FROM (SELECT DISTINCT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
LEFT JOIN policies USING (customer_id)
GROUP BY customer_id
