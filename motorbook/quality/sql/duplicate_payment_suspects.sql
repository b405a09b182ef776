-- Payments made at most a week after an equal one.
SELECT claim_id, amount_paid, payment_date,
       lag(payment_date) OVER (PARTITION BY claim_id, amount_paid ORDER BY payment_date) AS previous_payment_date,
       (payment_date - previous_payment_date)::INT AS days_apart
FROM bronze_payouts
WHERE claim_id IS NOT NULL AND payment_date IS NOT NULL AND amount_paid > 0
QUALIFY days_apart <= 7
