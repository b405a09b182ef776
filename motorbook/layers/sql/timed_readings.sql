-- The readings that have a policy id and a time.
SELECT * FROM bronze_iot_telematics WHERE policy_id IS NOT NULL AND "timestamp" IS NOT NULL
