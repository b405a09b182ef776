-- Incurred claims over earned premium through 2025, worked out day by day.
WITH days AS (
    SELECT policy_id, policy_type, coalesce(end_date, start_date + 364) AS term_end,
           premium_amount / (term_end - start_date + 1) AS share,
           unnest(generate_series(start_date, least(term_end, DATE '2025-12-31'), INTERVAL 1 DAY))::DATE AS day
    FROM policy_terms
    WHERE premium_amount > 0
), losses AS (
    SELECT policy_id, incident_date AS day, sum(claim_amount) AS amount
    FROM latest_claims
    WHERE claim_amount > 0 AND status IS DISTINCT FROM 'DENIED'
    GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS earned_month, policy_type, count(*) AS policy_days,
       sum(share) AS earned_premium, coalesce(sum(amount), 0) AS incurred,
       incurred / earned_premium * 100 AS loss_ratio_percentage
FROM days LEFT JOIN losses USING (policy_id, day)
GROUP BY 1, 2
