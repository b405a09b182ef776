-- Every payment, typed and flagged.
WITH typed AS (
    SELECT claim_id, paid.value AS payment_date, try_cast(amount_paid AS DOUBLE) AS amount_paid,
           upper(payment_method) AS payment_method, timezone('UTC', landed_at) AS landed_at
    FROM raw_payouts
    LEFT JOIN read_dates paid ON paid.text = payment_date
)
SELECT *, amount_paid < 0 AS invalid_amount_paid, payment_date IS NULL AS invalid_payment_date
FROM typed
