-- Policies with moving readings outside their term.
WITH moving AS (
    SELECT policy_id, "timestamp", "timestamp"::DATE < start_date AS is_early, "timestamp"::DATE > end_date AS is_late
    FROM timed_readings JOIN policy_terms USING (policy_id)
    WHERE speed > 0
)
SELECT policy_id, count(*) AS moving_readings, count(*) FILTER (is_early) AS readings_before_start,
       count(*) FILTER (is_late) AS readings_after_end,
       count(DISTINCT "timestamp"::DATE) FILTER (is_early OR is_late) AS uncovered_days,
       max("timestamp") FILTER (is_early OR is_late) AS last_uncovered_at
FROM moving
GROUP BY policy_id
HAVING uncovered_days > 0
