-- Each claim record with the payments that landed from 30 days before to 60 days after it.
SELECT c.claim_id, c.landed_at AS claim_landed_at, status, p.landed_at AS payout_landed_at, payment_date, amount_paid
FROM bronze_claims c
LEFT JOIN bronze_payouts p
       ON p.claim_id = c.claim_id
      AND p.landed_at BETWEEN c.landed_at - INTERVAL 30 DAYS AND c.landed_at + INTERVAL 60 DAYS
