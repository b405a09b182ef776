-- Ids that match no record of the feed that they point to.
WITH children AS (
    SELECT 'raw_policies' AS child_table, 'customer' AS kind, customer_id AS id, landed_at FROM raw_policies
    UNION ALL SELECT 'raw_claims', 'policy', policy_id, landed_at FROM raw_claims
    UNION ALL SELECT 'raw_telematics', 'policy', policy_id, landed_at FROM raw_telematics
    UNION ALL SELECT 'raw_payouts', 'claim', claim_id, landed_at FROM raw_payouts
), parents AS (
    SELECT 'customer' AS kind, customer_id AS id FROM raw_customers
    UNION SELECT 'policy', policy_id FROM raw_policies
    UNION SELECT 'claim', claim_id FROM raw_claims
), orphans AS (
    SELECT child_table, kind, id, count(*) AS row_count, timezone('UTC', min(landed_at)) AS first_landed_at
    FROM children ANTI JOIN parents USING (kind, id)
    GROUP BY ALL
)
SELECT child_table, id AS orphan_id, row_count, first_landed_at,
       (SELECT min(p.id) FROM parents p WHERE p.kind = o.kind AND upper(trim(p.id, ' ')) = upper(trim(o.id, ' ')))
           AS likely_id
FROM orphans o
