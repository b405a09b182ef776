-- Each claim record with the verdict of the policy book.
SELECT claim_id, c.policy_id, c.landed_at,
       CASE WHEN p.policy_id IS NULL THEN 'unknown_policy'
            WHEN incident_date IS NULL OR start_date IS NULL THEN 'undated'
            WHEN incident_date < start_date OR incident_date > end_date THEN 'outside_cover'
            WHEN claim_amount IS NULL OR claim_amount < 0 THEN 'bad_amount'
            WHEN coverage_limit > 0 AND claim_amount > coverage_limit THEN 'over_limit'
            ELSE 'accepted' END AS verdict
FROM bronze_claims c LEFT JOIN latest_policies p ON p.policy_id = c.policy_id
