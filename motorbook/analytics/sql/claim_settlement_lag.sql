-- Days from filing to last payment of closed and reopened claims.
SELECT date_trunc('month', filed_date)::TIMESTAMP AS month,
       count(*) AS total_claims_processed,
       avg(days) AS avg_processing_days,
       list_sort(list(days))[(count(*) + 1) // 2]::INT AS median_processing_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10]::INT AS p90_processing_days,
       count(*) FILTER (days <= 30) AS claims_processed_within_30_days,
       count(*) FILTER (days > 60) AS claims_processed_over_60_days
FROM (SELECT *, last_payment_date - filed_date AS days FROM fact_claims_lifecycle)
WHERE status IN ('CLOSED', 'REOPENED') AND days >= 0
GROUP BY 1
