-- Customer ids that lost records to another id.
WITH merged AS (
    SELECT b.customer_id, d.customer_id AS survivor_id, count(*) AS merged_rows
    FROM bronze_customers b
    JOIN dim_customers d ON lower(trim(b.name, ' ')) = lower(trim(d.name, ' ')) AND b.dob IS NOT DISTINCT FROM d.dob
    WHERE b.customer_id IS NOT NULL AND b.customer_id IS DISTINCT FROM d.customer_id
    GROUP BY ALL
)
SELECT *,
       EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = merged.customer_id) AS still_present,
       (SELECT count(*) FROM raw_policies p ANTI JOIN dim_customers USING (customer_id)
        WHERE p.customer_id = merged.customer_id) AS stranded_policies
FROM merged
