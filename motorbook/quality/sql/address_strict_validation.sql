-- Each customer record's address with a verdict.
SELECT customer_id, timezone('UTC', landed_at) AS landed_at,
       parts.street, parts.city, parts.state, parts.zip AS zip_code,
       CASE WHEN address IS NULL THEN 'missing'
            WHEN is_blank THEN 'blank'
            WHEN NOT is_object THEN 'malformed'
            WHEN '' NOT IN (parts.street, parts.city, parts.state, parts.zip) THEN 'ok'
            ELSE 'incomplete' END AS verdict
FROM raw_customers LEFT JOIN parsed_addresses USING (address)
