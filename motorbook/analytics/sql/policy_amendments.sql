-- Every delivery of a policy that differs from the one before it.
WITH versions AS (
    SELECT *, dense_rank() OVER (PARTITION BY policy_id ORDER BY landed_at) AS version
    FROM bronze_policies
    QUALIFY 1 = row_number() OVER (
        PARTITION BY policy_id, landed_at
        ORDER BY customer_id, vehicle_id, policy_type, start_date, end_date, premium_amount, coverage_limit)
)
SELECT b.policy_id, b.landed_at AS amended_at,
       concat_ws(',',
           if(a.coverage_limit IS DISTINCT FROM b.coverage_limit, 'coverage_limit', NULL),
           if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
           if(a.end_date IS DISTINCT FROM b.end_date, 'end_date', NULL),
           if(a.policy_type IS DISTINCT FROM b.policy_type, 'policy_type', NULL),
           if(a.premium_amount IS DISTINCT FROM b.premium_amount, 'premium_amount', NULL),
           if(a.start_date IS DISTINCT FROM b.start_date, 'start_date', NULL),
           if(a.vehicle_id IS DISTINCT FROM b.vehicle_id, 'vehicle_id', NULL)) AS changed_columns,
       a.premium_amount AS old_premium_amount, b.premium_amount AS new_premium_amount,
       a.end_date AS old_end_date, b.end_date AS new_end_date
FROM versions a JOIN versions b ON b.policy_id = a.policy_id AND b.version = a.version + 1
WHERE changed_columns <> ''
