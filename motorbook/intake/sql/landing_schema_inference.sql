-- The fields seen in each folder.
WITH kinds AS (
    SELECT * REPLACE (
        CASE WHEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(field_value AS BIGINT) IS NOT NULL THEN 'bigint'
             WHEN kind IN ('UBIGINT', 'DOUBLE') THEN 'double'
             WHEN kind = 'OBJECT' THEN 'struct'
             WHEN kind = 'VARCHAR' THEN 'string'
             WHEN kind <> 'NULL' THEN lower(kind) END AS kind)
    FROM line_members
)
SELECT folder, field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(*) - count(kind) AS null_count, min(landed_at) AS first_landed_at, is_declared
FROM kinds
GROUP BY folder, field_name, is_declared
