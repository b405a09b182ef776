-- Every policy record, typed and flagged.
WITH typed AS (
    SELECT policy_id, customer_id, vehicle_id, upper(policy_type) AS policy_type,
           starts.value AS start_date, ends.value AS end_date,
           try_cast(premium_amount AS DOUBLE) AS premium_amount, try_cast(coverage_limit AS DOUBLE) AS coverage_limit,
           timezone('UTC', landed_at) AS landed_at
    FROM raw_policies
    LEFT JOIN read_dates starts ON starts.text = start_date
    LEFT JOIN read_dates ends ON ends.text = end_date
)
SELECT *,
       count(*) OVER (PARTITION BY policy_id) > 1 AS is_duplicate_policy,
       premium_amount < 0 AS invalid_premium_amount,
       coverage_limit < 0 AS invalid_coverage_limit,
       start_date IS NULL OR coalesce(start_date > end_date, false) AS invalid_policy_dates,
       count(*) OVER (PARTITION BY customer_id, vehicle_id) > 1 AS has_overlapping_policies
FROM typed
