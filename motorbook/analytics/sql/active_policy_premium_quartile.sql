-- Policies that are active at the end of 2025, beside the exact lower quartile of their type.
SELECT policy_id, policy_type, risk_category, premium_amount,
       min(premium_amount) FILTER (4 * place >= premiums) OVER (PARTITION BY policy_type) AS premium_25th_percentile,
       premium_amount <= premium_25th_percentile AS in_lowest_quartile
FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_type ORDER BY premium_amount) AS place,
           count(premium_amount) OVER (PARTITION BY policy_type) AS premiums
    FROM fact_policy_risk_profile
    WHERE end_date IS NULL OR end_date > DATE '2025-12-31'
)
