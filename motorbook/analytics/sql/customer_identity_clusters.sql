-- Each customer id with everything that it reaches through equal names and birth dates.
WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id, dob, nullif(lower(trim(name, ' ')), '') AS clean_name
    FROM bronze_customers
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM people a JOIN people b USING (dob, clean_name)
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS master_id, count(*) AS cluster_size FROM reach GROUP BY customer_id
