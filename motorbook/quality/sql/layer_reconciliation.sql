-- Rows and money from bronze to the facts; m is the number of fact rows that a bronze row gives.
WITH bronze AS (
    SELECT 'policies' AS entity, if(premium_amount > 0, premium_amount, 0) AS amount,
           (SELECT count(*) FROM dim_customers c WHERE c.is_current AND c.customer_id = p.customer_id) AS m
    FROM bronze_policies p
    UNION ALL
    SELECT 'claims', coalesce(claim_amount, 0),
           (SELECT count(*) FROM fact_policy_risk_profile p WHERE p.policy_id = c.policy_id)
    FROM bronze_claims c
), facts AS (
    SELECT 'policies' AS entity, count(*) AS fact_rows, coalesce(sum(premium_amount), 0) AS fact_amount
    FROM fact_policy_risk_profile
    UNION ALL
    SELECT 'claims', count(*), coalesce(sum(claim_amount), 0) FROM fact_claims_lifecycle
)
SELECT entity, count(m) AS bronze_rows, count(*) FILTER (m = 0) AS dropped_rows,
       coalesce(sum(m - 1) FILTER (m > 0), 0)::BIGINT AS added_rows, fact_rows,
       coalesce(sum(amount), 0) AS bronze_amount, coalesce(sum(amount) FILTER (m = 0), 0) AS dropped_amount,
       coalesce(sum((m - 1) * amount) FILTER (m > 0), 0) AS added_amount, fact_amount
FROM facts LEFT JOIN bronze USING (entity)
GROUP BY entity, fact_rows, fact_amount
