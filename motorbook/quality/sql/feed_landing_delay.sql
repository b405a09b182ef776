-- The calendar days from a record's own date to its landing, per feed and month of landing.
WITH records AS (
    SELECT 'customers' AS feed, landed_at, updated_at::DATE AS made FROM bronze_customers
    UNION ALL SELECT 'claims', landed_at, filed_date FROM bronze_claims
    UNION ALL SELECT 'payouts', landed_at, payment_date FROM bronze_payouts
    UNION ALL SELECT 'telematics', landed_at, "timestamp"::DATE FROM bronze_iot_telematics
), delays AS (
    SELECT feed, date_trunc('month', landed_at)::DATE AS landed_month, (landed_at::DATE - made)::INT AS days
    FROM records
)
SELECT feed, landed_month, count(*) AS record_count, count(*) - count(days) AS undated_count,
       count(*) FILTER (days < 0) AS future_count, count(*) FILTER (days > 7) AS late_count,
       (list(days ORDER BY days) FILTER (days >= 0))[(count(*) FILTER (days >= 0) + 1) // 2] AS median_delay_days,
       (list(days ORDER BY days) FILTER (days >= 0))[(99 * count(*) FILTER (days >= 0) + 99) // 100] AS p99_delay_days
FROM delays
GROUP BY feed, landed_month
