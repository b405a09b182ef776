-- Claims whose running total of payments passed the coverage limit.
WITH running AS (
    SELECT claim_id, payment_date,
           sum(amount_paid) OVER (PARTITION BY claim_id ORDER BY payment_date) AS so_far,
           sum(amount_paid) OVER (PARTITION BY claim_id) AS total
    FROM bronze_payouts
    WHERE payment_date IS NOT NULL AND amount_paid IS NOT NULL
)
SELECT claim_id, policy_id, coverage_limit, min(payment_date) AS breach_date,
       arg_min(so_far, payment_date) AS paid_at_breach, any_value(total) AS total_paid
FROM running JOIN latest_claims USING (claim_id) JOIN latest_policies USING (policy_id)
WHERE coverage_limit > 0 AND so_far > coverage_limit + 0.005
GROUP BY ALL
