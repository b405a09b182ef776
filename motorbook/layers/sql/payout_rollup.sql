-- The payments of each claim id.
SELECT claim_id, count(*) AS payment_count, sum(amount_paid) AS total_amount_paid,
       min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
FROM bronze_payouts
GROUP BY claim_id
