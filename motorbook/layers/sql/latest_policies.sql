-- The last delivery of each policy.
SELECT policy_id, customer_id, vehicle_id, policy_type, start_date, end_date, premium_amount, coverage_limit, landed_at
FROM bronze_policies
WHERE policy_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY policy_id
    ORDER BY landed_at DESC, customer_id, vehicle_id, policy_type, start_date, end_date, premium_amount, coverage_limit)
