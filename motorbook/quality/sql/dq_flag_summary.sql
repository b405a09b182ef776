-- Every flag's counts per month of landing.
SELECT table_name, flag_name, date_trunc('month', landed_at)::DATE AS landed_month,
       count(*) FILTER (flag) AS true_count, count(*) FILTER (NOT flag) AS false_count,
       count(*) FILTER (flag IS NULL) AS null_count, true_count / count(*) AS true_share
FROM bronze_flags
GROUP BY 1, 2, 3
