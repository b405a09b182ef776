-- Pairs of a vehicle's policies that share a day.
SELECT a.policy_id AS policy_id_a, b.policy_id AS policy_id_b, customer_id, vehicle_id,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM policy_terms a JOIN policy_terms b USING (customer_id, vehicle_id)
WHERE a.policy_id < b.policy_id AND (overlap_end IS NULL OR overlap_end >= overlap_start)
