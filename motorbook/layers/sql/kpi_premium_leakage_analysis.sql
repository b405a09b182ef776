-- Underpriced high-risk policies that are active at the end of 2025, with exact quartiles.
WITH active AS (
    SELECT p.*
    FROM fact_policy_risk_profile p
    JOIN dim_customers c ON c.customer_id = p.customer_id AND c.is_current
    WHERE end_date IS NULL OR end_date > DATE '2025-12-31'
), quartiles AS (
    SELECT policy_type, list_sort(list(premium_amount))[(count(premium_amount) + 3) // 4] AS quartile
    FROM active
    GROUP BY policy_type
)
SELECT policy_id, customer_id, risk_score, risk_category, premium_amount,
       1150 - premium_amount AS premium_leakage_amount,
       1150 AS expected_premium_midpoint,
       if(premium_leakage_amount > 0, 'Increase Premium on Renewal', 'Review Policy') AS recommendation
FROM active JOIN quartiles ON active.policy_type IS NOT DISTINCT FROM quartiles.policy_type
WHERE risk_category = 'HIGH' AND (premium_amount <= quartile OR premium_amount < 500)
