-- The number of rows in each of the twelve tables.
SELECT 'bronze_customers' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM bronze_customers
UNION ALL SELECT 'bronze_policies', 'bronze', count(*) FROM bronze_policies
UNION ALL SELECT 'bronze_claims', 'bronze', count(*) FROM bronze_claims
UNION ALL SELECT 'bronze_payouts', 'bronze', count(*) FROM bronze_payouts
UNION ALL SELECT 'bronze_iot_telematics', 'bronze', count(*) FROM bronze_iot_telematics
UNION ALL SELECT 'dim_customers', 'silver', count(*) FROM dim_customers
UNION ALL SELECT 'fact_policy_risk_profile', 'silver', count(*) FROM fact_policy_risk_profile
UNION ALL SELECT 'fact_claims_lifecycle', 'silver', count(*) FROM fact_claims_lifecycle
UNION ALL SELECT 'kpi_loss_ratio', 'gold', count(*) FROM kpi_loss_ratio
UNION ALL SELECT 'kpi_claim_processing_lag', 'gold', count(*) FROM kpi_claim_processing_lag
UNION ALL SELECT 'kpi_premium_leakage_analysis', 'gold', count(*) FROM kpi_premium_leakage_analysis
UNION ALL SELECT 'kpi_frequency_severity', 'gold', count(*) FROM kpi_frequency_severity
