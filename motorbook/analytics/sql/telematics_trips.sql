-- Distinct readings, cut into trips at gaps of more than 30 minutes.
WITH spaced AS (
    SELECT *, "timestamp" > lag("timestamp") OVER (PARTITION BY policy_id ORDER BY "timestamp") + INTERVAL 30 MINUTES
               AS follows_gap
    FROM (SELECT DISTINCT policy_id, "timestamp", speed, mileage, hard_braking_event FROM timed_readings)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY policy_id ORDER BY "timestamp") AS trip FROM spaced
)
SELECT policy_id, min("timestamp") AS trip_start, max("timestamp") AS trip_end, count(*) AS reading_count,
       max(mileage) FILTER (mileage >= 0) - min(mileage) FILTER (mileage >= 0) AS miles, max(speed) AS max_speed,
       count(*) FILTER (hard_braking_event) AS hard_braking_count, count(*) FILTER (speed > 80) AS speeding_events_count
FROM numbered
GROUP BY policy_id, trip
