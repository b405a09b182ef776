-- Premiums, paid claims and reserves by the month in which they are booked.
WITH bookings AS (
    SELECT 'premium' AS kind, start_date AS day, premium_amount AS amount FROM fact_policy_risk_profile
    UNION ALL
    SELECT 'paid', last_payment_date, total_amount_paid FROM fact_claims_lifecycle WHERE status = 'CLOSED'
    UNION ALL
    SELECT 'reserve', filed_date, claim_amount FROM fact_claims_lifecycle WHERE status IN ('OPEN', 'REOPENED')
)
SELECT date_trunc('month', day)::TIMESTAMP AS month,
       coalesce(sum(amount) FILTER (kind = 'premium'), 0) AS total_premiums_collected,
       coalesce(sum(amount) FILTER (kind = 'paid'), 0) AS total_claims_paid,
       coalesce(sum(amount) FILTER (kind = 'reserve'), 0) AS claims_reserved
FROM bookings
WHERE day IS NOT NULL AND amount IS NOT NULL
GROUP BY 1
