-- Every reading, typed and flagged.
WITH typed AS (
    SELECT policy_id, taken.value AS "timestamp",
           try_cast(speed AS DOUBLE) AS speed, try_cast(mileage AS DOUBLE) AS mileage,
           CASE WHEN regexp_full_match(lower(hard_braking_event), '\s*(t|true|y|yes|1)\s*') THEN true
                WHEN regexp_full_match(lower(hard_braking_event), '\s*(f|false|n|no|0)\s*') THEN false
           END AS hard_braking_event,
           timezone('UTC', landed_at) AS landed_at
    FROM raw_telematics
    LEFT JOIN read_times taken ON taken.column_name = 'timestamp' AND taken.text = "timestamp"
)
SELECT *, speed < 0 AS invalid_speed, mileage < 0 AS invalid_mileage, "timestamp" IS NULL AS invalid_timestamp
FROM typed
