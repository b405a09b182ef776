-- Groups of customers that are connected through vehicles or addresses.
WITH RECURSIVE belongings AS (
    SELECT customer_id, [vehicle_id] AS thing FROM latest_policies WHERE vehicle_id <> ''
    UNION
    SELECT customer_id, [lower(trim(address_struct.street, ' ')), lower(trim(address_struct.zip, ' '))] AS thing
    FROM bronze_customers
    WHERE thing[1] <> '' AND thing[2] <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM belongings a JOIN belongings b USING (thing)
    WHERE one <> other
), reach(customer_id, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, reached FROM reach JOIN links ON one = customer_id WHERE reached < other
), members AS (
    SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY customer_id
)
SELECT group_id, count(DISTINCT customer_id) AS customer_count, count(DISTINCT policy_id) AS policy_count,
       count(claim_id) AS claim_count, coalesce(sum(claim_amount) FILTER (claim_amount > 0), 0) AS claimed_amount
FROM members LEFT JOIN latest_policies USING (customer_id) LEFT JOIN latest_claims USING (policy_id)
GROUP BY group_id
