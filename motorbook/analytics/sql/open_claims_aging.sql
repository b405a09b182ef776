-- The backlog at the end of 2025.
SELECT claim_type, status,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 365 THEN '61-365' ELSE '366+' END
           AS age_band,
       count(*) AS claim_count, max(age)::INT AS oldest_days, sum(total_amount_paid) AS total_paid,
       coalesce(sum(unpaid) FILTER (unpaid > 0), 0) AS outstanding
FROM (
    SELECT *, DATE '2025-12-31' - filed_date AS age, claim_amount - total_amount_paid AS unpaid
    FROM fact_claims_lifecycle
)
WHERE status IN ('OPEN', 'REOPENED') AND age >= 0
GROUP BY 1, 2, 3
