-- The readings of the thirty days before each claim's incident.
SELECT claim_id, c.policy_id, incident_date, count("timestamp") AS reading_count,
       count(DISTINCT "timestamp"::DATE) AS driving_days,
       count(*) FILTER (hard_braking_event) AS hard_braking_count,
       count(*) FILTER (speed > 80) AS speeding_events_count, max(speed) AS max_speed
FROM latest_claims c
LEFT JOIN timed_readings r
       ON r.policy_id = c.policy_id AND "timestamp"::DATE BETWEEN incident_date - 30 AND incident_date - 1
WHERE c.policy_id IS NOT NULL AND incident_date IS NOT NULL
GROUP BY ALL
