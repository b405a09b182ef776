-- Each policy's steps from one odometer reading to the next, by kind.
WITH points AS (
    SELECT DISTINCT policy_id, "timestamp", mileage FROM timed_readings WHERE mileage >= 0
), steps AS (
    SELECT policy_id, mileage, mileage - lag(mileage) OVER w AS miles,
           1 + (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w) / 1e6 / 24 AS possible
    FROM points
    WINDOW w AS (PARTITION BY policy_id ORDER BY "timestamp", mileage)
)
SELECT policy_id, count(miles) AS step_count, count(*) FILTER (miles < 0) AS rollback_count,
       count(*) FILTER (miles > possible) AS jump_count,
       coalesce(sum(miles) FILTER (miles BETWEEN 0 AND possible), 0) AS plausible_miles,
       max(mileage) - min(mileage) AS range_miles
FROM steps
GROUP BY policy_id
