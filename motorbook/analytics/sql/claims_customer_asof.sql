-- Each claim with the customer version that was valid at the start of the incident's day.
SELECT claim_id, policy_id, p.customer_id, incident_date, valid_from, state, credit_score, occupation_clean, is_current
FROM latest_claims
JOIN latest_policies p USING (policy_id)
LEFT JOIN dim_customers c
       ON c.customer_id = p.customer_id AND valid_from <= incident_date
      AND incident_date < coalesce(valid_to, TIMESTAMP 'infinity')
