-- The latest record of each name and birth date, chained into periods per customer id.
WITH cleaned AS (
    SELECT customer_id, name, dob,
           coalesce(address_struct.street, 'UNKNOWN') AS street, coalesce(address_struct.city, 'UNKNOWN') AS city,
           coalesce(address_struct.state, 'UNKNOWN') AS state, coalesce(address_struct.zip, 'UNKNOWN') AS zip_code,
           CASE WHEN NOT invalid_credit_score THEN credit_score END AS credit_score,
           coalesce(array_to_string([upper(word[1]) || lower(word[2:])
                                     FOR word IN string_split(trim(occupation, ' '), ' ')], ' '),
                    'UNKNOWN') AS occupation_clean,
           coalesce(updated_at, dob::TIMESTAMP) AS valid_from
    FROM bronze_customers
    WHERE name IS NOT NULL
), kept AS (
    SELECT * FROM cleaned
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lower(trim(name, ' ')), dob
        ORDER BY valid_from DESC, customer_id, name, street, city, state, zip_code, credit_score, occupation_clean)
)
SELECT *,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, name, dob NULLS FIRST)
           AS valid_to,
       valid_to IS NULL AS is_current
FROM kept
