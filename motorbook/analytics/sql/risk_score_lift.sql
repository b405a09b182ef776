-- Claim frequency per decile of the risk score.
WITH ranked AS (
    SELECT risk_score, (SELECT count(*) FROM latest_claims c WHERE c.policy_id = p.policy_id) AS claims,
           10 * (row_number() OVER (ORDER BY risk_score, policy_id) - 1) // count(*) OVER () + 1 AS decile
    FROM latest_policies p JOIN policy_risk USING (policy_id)
    WHERE total_miles_driven > 0
)
SELECT decile::INT AS decile, count(*) AS policy_count, min(risk_score) AS min_score, max(risk_score) AS max_score,
       sum(claims)::BIGINT AS claim_count, avg(claims) * 1000 AS claims_per_1000_policies,
       coalesce(avg(claims) / (SELECT nullif(avg(claims), 0) FROM ranked), 0) AS lift
FROM ranked
GROUP BY 1
