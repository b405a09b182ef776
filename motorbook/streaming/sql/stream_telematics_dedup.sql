-- The distinct readings that landed within a day of being taken.
SELECT DISTINCT policy_id, "timestamp", speed, mileage, hard_braking_event
FROM timed_readings
WHERE "timestamp" BETWEEN landed_at - INTERVAL 24 HOURS AND landed_at
