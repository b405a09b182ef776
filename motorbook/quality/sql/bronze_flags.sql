-- One row per bronze row and quality flag.
WITH flagged AS (
    SELECT 'bronze_customers' AS table_name, landed_at,
           to_json(struct_pack(*COLUMNS('^(is_duplicate|invalid)_'))) AS flags
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_policies', landed_at, to_json(struct_pack(*COLUMNS('^(is_duplicate|invalid|has_overlapping)_')))
    FROM bronze_policies
    UNION ALL
    SELECT 'bronze_claims', landed_at, to_json(struct_pack(*COLUMNS('^(is_duplicate|invalid)_'))) FROM bronze_claims
    UNION ALL
    SELECT 'bronze_payouts', landed_at, to_json(struct_pack(*COLUMNS('^invalid_'))) FROM bronze_payouts
    UNION ALL
    SELECT 'bronze_iot_telematics', landed_at, to_json(struct_pack(*COLUMNS('^invalid_'))) FROM bronze_iot_telematics
), numbered AS (
    SELECT * REPLACE (flags::MAP(VARCHAR, BOOLEAN) AS flags), row_number() OVER () AS row_no FROM flagged
)
SELECT table_name, row_no, landed_at, unnest(map_keys(flags)) AS flag_name, unnest(map_values(flags)) AS flag
FROM numbered
