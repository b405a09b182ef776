-- Policies in force, started and ended on each day through 2025, counted day by day.
WITH calendar AS (
    SELECT policy_type, unnest(generate_series(min(start_date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS cover_date
    FROM policy_terms
    GROUP BY policy_type
)
SELECT c.policy_type, cover_date, count(policy_id) AS in_force,
       count(*) FILTER (start_date = cover_date) AS started, count(*) FILTER (end_date = cover_date) AS ended
FROM calendar c
LEFT JOIN policy_terms p
       ON p.policy_type IS NOT DISTINCT FROM c.policy_type
      AND cover_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
GROUP BY 1, 2
