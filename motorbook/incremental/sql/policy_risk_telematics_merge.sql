-- The policy rows whose category differs without and with the readings landed since mid-2025.
WITH earlier AS (
    SELECT policy_id, max(mileage) - min(mileage) AS miles,
           count(*) FILTER (hard_braking_event) + count(*) FILTER (speed > 80) AS events
    FROM bronze_iot_telematics
    WHERE landed_at < TIMESTAMP '2025-07-01'
    GROUP BY policy_id
)
SELECT policy_id, customer_id, if(miles > 0, events / (miles / 100), 0) AS old_risk_score, risk_score AS new_risk_score,
       CASE WHEN old_risk_score > 5 THEN 'HIGH' WHEN old_risk_score > 2 THEN 'MEDIUM' ELSE 'LOW' END
           AS old_risk_category,
       risk_category AS new_risk_category
FROM fact_policy_risk_profile LEFT JOIN earlier USING (policy_id)
WHERE old_risk_category <> new_risk_category
