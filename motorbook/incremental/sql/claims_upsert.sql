-- Upserting batch by batch ends at the last delivery of each claim.
SELECT * FROM latest_claims
