-- Each address text with its four fields, which are null unless it is one JSON object.
WITH texts AS (
    SELECT DISTINCT address, CASE WHEN try(json_type(address)) = 'OBJECT' THEN address END AS object
    FROM raw_customers
)
SELECT address, object IS NOT NULL AS is_object, trim(address, E' \t\r\n') = '' AS is_blank,
       {street: object ->> 'street', city: object ->> 'city', state: object ->> 'state', zip: object ->> 'zip'} AS parts
FROM texts
