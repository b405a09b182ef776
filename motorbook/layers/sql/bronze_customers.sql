-- Every customer record, typed and flagged.
WITH typed AS (
    SELECT customer_id, name, born.value AS dob, updated.value AS updated_at,
           CASE WHEN regexp_full_match(credit_score, '\s*[+-]?\d*\.?\d*\s*')
                THEN try_cast(trunc(try_cast(credit_score AS DOUBLE)) AS INT) END AS credit_score,
           occupation, address, timezone('UTC', landed_at) AS landed_at,
           CASE WHEN NOT is_blank THEN parts END AS address_struct
    FROM raw_customers
    LEFT JOIN read_dates born ON born.text = dob
    LEFT JOIN read_times updated ON updated.column_name = 'updated_at' AND updated.text = updated_at
    LEFT JOIN parsed_addresses USING (address)
)
SELECT *,
       count(*) OVER (PARTITION BY customer_id) > 1 AS is_duplicate_customer,
       credit_score NOT BETWEEN 300 AND 850 AS invalid_credit_score,
       dob IS NULL AND updated_at IS NOT NULL AS invalid_dob,
       address_struct IS NULL AND address IS NOT NULL AS invalid_address_json
FROM typed
