-- Policies in force at the end of 2025 whose last reading landed more than 90 days before.
SELECT policy_id, customer_id, vehicle_id, count(*) AS reading_count,
       count(*) - count(*) FILTER ("timestamp" BETWEEN reading.landed_at - INTERVAL 365 DAYS AND reading.landed_at)
           AS bad_clock_count,
       max(reading.landed_at) AS last_landed_at, (DATE '2025-12-31' - last_landed_at::DATE)::INT AS silent_days
FROM latest_policies JOIN bronze_iot_telematics reading USING (policy_id)
WHERE reading.landed_at < TIMESTAMP '2026-01-01'
  AND DATE '2025-12-31' BETWEEN start_date AND coalesce(end_date, DATE '2025-12-31')
GROUP BY policy_id, customer_id, vehicle_id
HAVING silent_days > 90
