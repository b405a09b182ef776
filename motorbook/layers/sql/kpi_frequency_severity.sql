-- Started policies and covered claims per month and policy type, with exact medians.
WITH started AS (
    SELECT date_trunc('month', start_date)::TIMESTAMP AS month, policy_type, count(DISTINCT policy_id) AS total_policies
    FROM fact_policy_risk_profile
    WHERE start_date IS NOT NULL AND policy_type IS NOT NULL
    GROUP BY ALL
), covered AS (
    SELECT date_trunc('month', incident_date)::TIMESTAMP AS month, policy_type, count(*) AS claims,
           avg(claim_amount) AS mean, list_sort(list(claim_amount))[(count(claim_amount) + 1) // 2] AS middle
    FROM fact_claims_lifecycle
    WHERE is_valid_claim
    GROUP BY ALL
)
SELECT started.*, coalesce(claims, 0) AS total_claims, coalesce(mean, 0) AS avg_claim_amount,
       coalesce(middle, 0) AS median_claim_amount,
       if(total_policies > 0, total_claims / total_policies * 1000, 0) AS claims_per_1000_policies
FROM started LEFT JOIN covered USING (month, policy_type)
