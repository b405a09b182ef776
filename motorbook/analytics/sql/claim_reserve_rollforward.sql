-- Every claim's reserve at every month's close through 2025, from what had landed by then, and its movements.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(landed_at))::DATE, DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
           AS month
    FROM bronze_claims
), latest AS (
    SELECT * FROM months JOIN bronze_claims ON landed_at < month + INTERVAL 1 MONTH WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, claim_id ORDER BY landed_at DESC, policy_id, incident_date,
                               filed_date, claim_amount, status, claim_type) = 1
), paid AS (
    SELECT month, claim_id, sum(try_cast(amount_paid::TEXT AS DECIMAL(26, 2))) AS total, max(payment_date) AS last_paid
    FROM months JOIN bronze_payouts ON landed_at < month + INTERVAL 1 MONTH GROUP BY 1, 2
), reserves AS (
    SELECT month, claim_id,
           if(coalesce(status, 'OPEN') IN ('OPEN', 'REOPENED') OR status = 'CLOSED' AND last_paid > filed_date,
              greatest(try_cast(claim_amount::TEXT AS DECIMAL(26, 2)) - coalesce(total, 0), 0), 0) AS reserve
    FROM latest LEFT JOIN paid USING (month, claim_id)
), moves AS (
    SELECT *, lag(reserve) OVER (PARTITION BY claim_id ORDER BY month) AS earlier FROM reserves
)
SELECT month, coalesce(sum(earlier), 0)::DOUBLE AS opening_reserve,
       coalesce(sum(reserve) FILTER (earlier IS NULL), 0)::DOUBLE AS new_reserve,
       sum(greatest(reserve - earlier, 0))::DOUBLE AS increases,
       sum(greatest(earlier - reserve, 0))::DOUBLE AS decreases,
       coalesce(sum(reserve), 0)::DOUBLE AS closing_reserve
FROM months LEFT JOIN moves USING (month) GROUP BY month
