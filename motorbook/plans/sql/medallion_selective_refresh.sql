-- Row counts before and after the last quarter's payments. Payments add rows only to two of the tables.
WITH earlier AS (
    SELECT * FROM bronze_payouts WHERE landed_at < TIMESTAMP '2025-10-01'
), earlier_lag AS (
    SELECT DISTINCT date_trunc('month', filed_date)
    FROM bronze_claims
    JOIN fact_policy_risk_profile USING (policy_id)
    JOIN (SELECT claim_id, max(payment_date) AS last_paid FROM earlier GROUP BY claim_id) USING (claim_id)
    WHERE status = 'CLOSED' AND last_paid = filed_date
)
SELECT table_name,
       if(table_name IN ('bronze_payouts', 'fact_claims_lifecycle', 'kpi_loss_ratio', 'kpi_claim_processing_lag',
                         'kpi_frequency_severity'), 'rebuilt', 'kept') AS action,
       CASE table_name WHEN 'bronze_payouts' THEN (SELECT count(*) FROM earlier)
                       WHEN 'kpi_claim_processing_lag' THEN (SELECT count(*) FROM earlier_lag)
                       ELSE row_count END AS rows_before,
       row_count AS rows_after
FROM medallion_full_refresh
