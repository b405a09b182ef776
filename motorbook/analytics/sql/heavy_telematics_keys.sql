-- Policy ids with at least 1% of the readings that landed in a month.
SELECT date_trunc('month', timezone('UTC', landed_at))::DATE AS landed_month, policy_id, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY landed_month)::BIGINT AS month_rows
FROM raw_telematics
WHERE policy_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 100 * estimated_rows >= month_rows
