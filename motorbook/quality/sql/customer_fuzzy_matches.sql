-- All pairs of names with one birth date that are one or two edits apart.
-- DuckDB counts edits in bytes, so each pair is first spelled in single-byte letters.
WITH identities AS (
    SELECT dob, lower(trim(name, ' ')) AS clean_name, min(customer_id) AS customer_id
    FROM bronze_customers
    WHERE clean_name <> ''
    GROUP BY ALL
), pairs AS (
    SELECT dob, a.clean_name AS name_a, b.clean_name AS name_b,
           a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM identities a JOIN identities b USING (dob)
    WHERE a.clean_name < b.clean_name
)
SELECT dob, name_a, name_b,
       levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes))::INT AS edit_distance,
       customer_id_a, customer_id_b
FROM pairs
WHERE edit_distance <= 2
