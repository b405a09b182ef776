-- Premium earned day by day through 2025. A term without an end, or with one in 9999, earns over 365 days.
WITH terms AS (
    SELECT *, if(year(end_date) < 9999, end_date, start_date + 364) AS last_day
    FROM policy_terms WHERE premium_amount > 0
), days AS (
    SELECT policy_type, premium_amount / (last_day - start_date + 1) AS amount,
           unnest(generate_series(start_date, least(last_day, DATE '2025-12-31'), INTERVAL 1 DAY)) AS day
    FROM terms
)
SELECT date_trunc('month', day)::DATE AS earned_month, policy_type, sum(amount) AS earned_premium
FROM days GROUP BY 1, 2
