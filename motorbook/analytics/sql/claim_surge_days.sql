-- Days whose claims of one type exceed the mean of the observed days among the 28 before by more than five deviations.
WITH days AS (
    SELECT trim(claim_type, ' ') AS claim_type, incident_date, count(*) AS claim_count,
           coalesce(sum(claim_amount) FILTER (claim_amount > 0), 0) AS claimed_amount
    FROM latest_claims WHERE incident_date IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT *, (SELECT coalesce(sum(earlier.claim_count), 0) FROM days earlier
               WHERE earlier.claim_type IS NOT DISTINCT FROM days.claim_type
                 AND days.incident_date - earlier.incident_date BETWEEN 1 AND 28)
              / (SELECT nullif(count(DISTINCT earlier.incident_date), 0) FROM days earlier
                 WHERE days.incident_date - earlier.incident_date BETWEEN 1 AND 28) AS usual_count
    FROM days WHERE incident_date - (SELECT min(incident_date) FROM days) >= 28
)
SELECT *, (claim_count - usual_count) / sqrt(usual_count + 1) AS deviations FROM compared WHERE deviations > 5
