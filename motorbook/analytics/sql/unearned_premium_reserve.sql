-- Premium written and earned per month and policy type, and the running difference.
WITH written AS (
    SELECT date_trunc('month', start_date)::DATE AS month, policy_type, sum(premium_amount) AS amount
    FROM policy_terms WHERE premium_amount > 0 GROUP BY 1, 2
)
SELECT earned_month AS month, earned.policy_type, coalesce(amount, 0) AS written_premium, earned_premium,
       sum(written_premium - earned_premium) OVER (PARTITION BY earned.policy_type ORDER BY earned_month)
           AS unearned_premium
FROM balance_sheet_premiums earned
LEFT JOIN written ON written.month = earned_month AND written.policy_type IS NOT DISTINCT FROM earned.policy_type
