-- Renewals of the policies that expired through November 2025.
WITH pairs AS (
    SELECT old.policy_type, old.end_date, old.premium_amount AS old_premium,
           new.policy_id AS renewal_id, new.premium_amount AS new_premium
    FROM policy_terms old
    LEFT JOIN latest_policies new
           ON new.customer_id = old.customer_id AND new.vehicle_id = old.vehicle_id
          AND new.start_date > old.start_date AND new.start_date <= old.end_date + 30
    WHERE old.customer_id IS NOT NULL AND old.vehicle_id IS NOT NULL AND old.end_date <= DATE '2025-11-30'
    QUALIFY 1 = row_number() OVER (PARTITION BY old.policy_id ORDER BY new.start_date, new.policy_id)
)
SELECT date_trunc('month', end_date)::DATE AS expiry_month, policy_type,
       count(*) AS expiring, count(renewal_id) AS renewed, renewed / expiring AS retention_rate,
       sum(new_premium) FILTER (old_premium > 0 AND new_premium > 0)
           / sum(old_premium) FILTER (old_premium > 0 AND new_premium > 0) AS premium_ratio
FROM pairs
GROUP BY 1, 2
