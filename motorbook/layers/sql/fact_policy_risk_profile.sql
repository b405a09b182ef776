-- Policies with their current holders and their driving risk.
SELECT p.* REPLACE (if(premium_amount > 0, premium_amount, NULL) AS premium_amount,
                    if(coverage_limit > 0, coverage_limit, NULL) AS coverage_limit),
       c.* EXCLUDE (customer_id),
       total_miles_driven,
       coalesce(hard_braking_count, 0) AS hard_braking_count,
       coalesce(speeding_events_count, 0) AS speeding_events_count,
       coalesce(risk_score, 0) AS risk_score,
       coalesce(risk_category, 'LOW') AS risk_category
FROM bronze_policies p
JOIN dim_customers c ON c.customer_id = p.customer_id AND c.is_current
LEFT JOIN policy_risk r ON r.policy_id = p.policy_id
