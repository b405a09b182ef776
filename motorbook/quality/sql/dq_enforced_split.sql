-- Bronze rows by the rules that they fail.
WITH judged AS (
    SELECT table_name,
           coalesce(string_agg(flag_name, ',' ORDER BY flag_name) FILTER (flag AND flag_name ^@ 'invalid_'), '')
               AS reasons
    FROM bronze_flags
    GROUP BY table_name, row_no
)
SELECT table_name, reasons, if(reasons = '', 'clean', 'quarantine') AS destination, count(*) AS row_count
FROM judged
GROUP BY ALL
