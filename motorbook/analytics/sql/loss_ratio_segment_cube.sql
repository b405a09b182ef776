-- The loss ratio for every subset of state, policy type and risk category.
WITH amounts AS (
    SELECT state, policy_type, risk_category, policy_id, premium_amount FROM fact_policy_risk_profile
    UNION ALL BY NAME
    SELECT state, policy_type, risk_category, status, total_amount_paid, claim_amount FROM fact_claims_lifecycle
)
SELECT grouping(state, policy_type, risk_category)::INT AS grouping_level, state, policy_type, risk_category,
       count(DISTINCT policy_id) AS total_policies, coalesce(sum(premium_amount), 0) AS premiums,
       coalesce(sum(total_amount_paid) FILTER (status = 'CLOSED'), 0) AS claims_paid,
       coalesce(sum(claim_amount) FILTER (status IN ('OPEN', 'REOPENED')), 0) AS claims_reserved,
       if(premiums > 0, (claims_paid + claims_reserved) / premiums * 100, 0) AS loss_ratio_percentage,
       CASE WHEN loss_ratio_percentage > 300 THEN 'EXTREME' WHEN loss_ratio_percentage > 150 THEN 'HIGH'
            ELSE 'NORMAL' END AS loss_ratio_flag
FROM amounts
GROUP BY CUBE (state, policy_type, risk_category)
HAVING count(*) > 0
