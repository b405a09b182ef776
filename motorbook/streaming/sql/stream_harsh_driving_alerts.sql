-- Half hours, starting every ten minutes, with at least three harsh events.
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, "timestamp") - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM stream_telematics_dedup
)
SELECT policy_id, window_start, window_start + INTERVAL 30 MINUTES AS window_end,
       count(*) FILTER (hard_braking_event) AS hard_braking_count, count(*) FILTER (speed > 80) AS speeding_events_count
FROM windows
GROUP BY policy_id, window_start
HAVING hard_braking_count + speeding_events_count >= 3
