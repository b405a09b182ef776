-- Payments through 2025 by accident quarter and development quarter.
WITH cells AS (
    SELECT date_trunc('quarter', incident_date)::DATE AS accident_quarter,
           date_diff('quarter', incident_date, payment_date) AS development,
           count(*) AS payments, sum(amount_paid) AS amount
    FROM bronze_payouts JOIN latest_claims USING (claim_id)
    WHERE amount_paid IS NOT NULL AND payment_date BETWEEN incident_date AND DATE '2025-12-31'
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT accident_quarter,
           unnest(generate_series(0, date_diff('quarter', accident_quarter, DATE '2025-12-31')))::INT AS development
    FROM cells
)
SELECT grid.*, coalesce(payments, 0) AS payment_count, coalesce(amount, 0) AS paid,
       sum(paid) OVER (PARTITION BY accident_quarter ORDER BY development) AS cumulative_paid
FROM grid LEFT JOIN cells USING (accident_quarter, development)
