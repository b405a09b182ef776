-- Harsh events per hundred believable miles, blended with the book's score by miles / (miles + 100).
WITH points AS (
    SELECT policy_id, epoch_us("timestamp") AS micros, mileage,
           count(*) FILTER (hard_braking_event) + count(*) FILTER (speed > 80) AS events
    FROM (SELECT DISTINCT policy_id, "timestamp", speed, mileage, hard_braking_event FROM timed_readings)
    WHERE mileage >= 0 GROUP BY ALL
), steps AS (
    SELECT policy_id, events, mileage - lag(mileage) OVER w AS miles, (micros - lag(micros) OVER w) / 1e6 AS seconds
    FROM points WINDOW w AS (PARTITION BY policy_id ORDER BY micros, mileage)
    QUALIFY seconds <= 1800 AND miles BETWEEN 0 AND 1 + seconds / 24
), policies AS (
    SELECT policy_id, risk_score, risk_category, coalesce(sum(events), 0)::BIGINT AS harsh_events,
           coalesce(sum(miles), 0) AS plausible_miles
    FROM policy_risk LEFT JOIN steps USING (policy_id) GROUP BY ALL
), with_book AS (
    SELECT *, (SELECT coalesce(100 * sum(harsh_events) / sum(plausible_miles), 0)
               FROM policies WHERE plausible_miles > 0) AS book_score
    FROM policies
)
SELECT * EXCLUDE (book_score), plausible_miles / (plausible_miles + 100) AS credibility,
       (100 * if(plausible_miles > 0, harsh_events, 0) + 100 * book_score) / (plausible_miles + 100) AS credible_score,
       CASE WHEN credible_score > 5 THEN 'HIGH' WHEN credible_score > 2 THEN 'MEDIUM' ELSE 'LOW' END
           AS credible_category
FROM with_book
