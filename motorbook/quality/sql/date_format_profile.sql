-- Which pattern read each date column.
WITH texts AS (
    SELECT 'dob' AS column_name, dob AS text FROM raw_customers
    UNION ALL SELECT unnest(['start_date', 'end_date']), unnest([start_date, end_date]) FROM raw_policies
    UNION ALL SELECT unnest(['incident_date', 'filed_date']), unnest([incident_date, filed_date]) FROM raw_claims
    UNION ALL SELECT 'payment_date', payment_date FROM raw_payouts
), judged AS (
    SELECT column_name, text, arg_min(pattern, precedence) AS pattern, arg_min(value, precedence) AS value,
           count(DISTINCT value) FILTER (pattern IN ('MM/dd/yyyy', 'dd/MM/yyyy')) = 2 AS is_ambiguous
    FROM (SELECT DISTINCT * FROM texts) JOIN date_readings USING (text)
    WHERE precedence <> 3 OR (pattern = 'MM-DD-yyyy' AND column_name = 'incident_date')
    GROUP BY column_name, text
)
SELECT column_name, if(text IS NULL, 'missing', coalesce(pattern, 'unreadable')) AS outcome, count(*) AS row_count,
       count(*) FILTER (is_ambiguous) AS ambiguous_count, min(value) AS min_date, max(value) AS max_date
FROM texts LEFT JOIN judged USING (column_name, text)
GROUP BY 1, 2
