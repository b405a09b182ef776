-- Moves between risk categories from one calendar month to the next.
WITH scored AS (
    SELECT policy_id, date_trunc('month', "timestamp")::DATE AS risk_month, max(mileage) - min(mileage) AS miles,
           if(miles > 0, (count(*) FILTER (hard_braking_event) + count(*) FILTER (speed > 80)) / (miles / 100), 0)
               AS score,
           CASE WHEN score > 5 THEN 'HIGH' WHEN score > 2 THEN 'MEDIUM' ELSE 'LOW' END AS category
    FROM timed_readings
    GROUP BY 1, 2
)
SELECT now.risk_month, coalesce(before.category, 'NONE') AS from_category, now.category AS to_category,
       count(*) AS policy_count
FROM scored now
LEFT JOIN scored before ON before.policy_id = now.policy_id AND before.risk_month + INTERVAL 1 MONTH = now.risk_month
GROUP BY ALL
