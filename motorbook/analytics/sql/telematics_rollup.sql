-- The readings of each policy id.
SELECT policy_id, count(*) AS reading_count, max(mileage) - min(mileage) AS total_miles_driven,
       sum(hard_braking_event::INT)::BIGINT AS hard_braking_count,
       count(*) FILTER (speed > 80) AS speeding_events_count,
       min("timestamp") AS first_reading, max("timestamp") AS last_reading
FROM bronze_iot_telematics
GROUP BY policy_id
