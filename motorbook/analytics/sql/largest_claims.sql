-- The ten largest covered claims per incident month and policy type.
SELECT date_trunc('month', incident_date)::DATE AS incident_month, policy_type,
       row_number() OVER (PARTITION BY incident_month, policy_type ORDER BY claim_amount DESC, claim_id)::INT
           AS "position",
       claim_id, policy_id, claim_amount,
       claim_amount / sum(claim_amount) OVER (PARTITION BY incident_month, policy_type) AS share_of_group
FROM latest_claims JOIN latest_policies USING (policy_id)
WHERE claim_amount > 0 AND incident_date BETWEEN start_date AND coalesce(end_date, incident_date)
QUALIFY "position" <= 10
