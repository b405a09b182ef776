-- Which pattern read each time column.
WITH texts AS (
    SELECT 'updated_at' AS column_name, updated_at AS text, landed_at FROM raw_customers
    UNION ALL SELECT 'timestamp', "timestamp", landed_at FROM raw_telematics
)
SELECT column_name, if(text IS NULL, 'missing', coalesce(pattern, 'unreadable')) AS outcome, count(*) AS row_count,
       count(*) FILTER (value > timezone('UTC', landed_at)) AS future_count,
       min(value) AS min_time, max(value) AS max_time
FROM texts LEFT JOIN read_times USING (column_name, text)
GROUP BY 1, 2
