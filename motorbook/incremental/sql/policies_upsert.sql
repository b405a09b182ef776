-- Upserting batch by batch ends at the last delivery of each policy.
SELECT * FROM latest_policies
