-- All readings by policy and clock hour.
SELECT policy_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS reading_count,
       avg(speed) FILTER (speed >= 0) AS avg_speed, max(speed) FILTER (speed >= 0) AS max_speed,
       count(*) FILTER (hard_braking_event) AS hard_braking_count, count(*) FILTER (speed > 80) AS speeding_events_count
FROM timed_readings
GROUP BY ALL
