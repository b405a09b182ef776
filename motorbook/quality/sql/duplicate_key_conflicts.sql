-- Repeated ids with the fields in which their records differ.
WITH records AS (
    SELECT 'bronze_customers' AS table_name, customer_id AS record_id,
           to_json(struct_pack(name, dob, updated_at, credit_score, occupation, address)) AS record
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_policies', policy_id,
           to_json(struct_pack(customer_id, vehicle_id, policy_type, start_date, end_date,
                               premium_amount := premium_amount + 0.0, coverage_limit := coverage_limit + 0.0))
    FROM bronze_policies
    UNION ALL
    SELECT 'bronze_claims', claim_id,
           to_json(struct_pack(policy_id, incident_date, filed_date, status, claim_type,
                               claim_amount := claim_amount + 0.0))
    FROM bronze_claims
), repeated AS (
    SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT record) AS variant_count
    FROM records
    WHERE record_id IS NOT NULL
    GROUP BY ALL
    HAVING row_count > 1
), conflicts AS (
    SELECT table_name, record_id, field.key AS name
    FROM records, json_each(record) field
    GROUP BY ALL
    HAVING count(DISTINCT field.value) > 1
)
SELECT repeated.*, coalesce(string_agg(name, ',' ORDER BY name), '') AS conflicting_columns
FROM repeated LEFT JOIN conflicts USING (table_name, record_id)
GROUP BY ALL
