-- Every file with the run that first saw it, and the earlier file of the same content if there is one.
WITH files AS (
    SELECT folder, file_name, timezone('UTC', min(landed_at)) AS landed_at, count(*) AS line_count,
           count(*) FILTER (NOT regexp_full_match(line_text, '[ \t\r\n]*')) AS records,
           list(line_text ORDER BY line_no) AS content
    FROM landing_lines GROUP BY ALL
), judged AS (
    SELECT *, nullif(first_value(file_name) OVER (PARTITION BY folder, content ORDER BY landed_at, file_name),
                     file_name) AS copy_of
    FROM files
)
SELECT folder, file_name, landed_at, CASE WHEN landed_at < TIMESTAMP '2025-01-01' THEN 1 ELSE 2 END AS run_no,
       line_count, copy_of, CASE WHEN copy_of IS NULL THEN records ELSE 0 END AS rows_loaded
FROM judged
