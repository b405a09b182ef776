-- Every date text in the feeds, with each pattern that reads it.
WITH texts AS (
    SELECT dob AS text FROM raw_customers
    UNION SELECT unnest([start_date, end_date]) FROM raw_policies
    UNION SELECT unnest([incident_date, filed_date]) FROM raw_claims
    UNION SELECT payment_date FROM raw_payouts
), patterns(precedence, pattern) AS (
    VALUES (1, 'yyyy-MM-dd'), (2, 'dd-MM-yyyy'), (3, 'MM-DD-yyyy'), (3, 'MM-dd-yyyy'),
           (4, 'MM/dd/yyyy'), (5, 'yyyy/MM/dd'), (6, 'dd/MM/yyyy')
), fields AS (
    SELECT text, precedence, pattern,
           try_cast(substr(text, strpos(pattern, 'yyyy'), 4) AS INT) AS y,
           try_cast(substr(text, strpos(pattern, 'MM'), 2) AS INT) AS m,
           try_cast(substr(text, strpos(lower(pattern), 'dd'), 2) AS INT) AS d
    FROM texts JOIN patterns ON regexp_replace(text, '[0-9]', '9', 'g') = regexp_replace(pattern, '\w', '9', 'g')
)
SELECT text, precedence, pattern,
       CASE WHEN pattern = 'MM-DD-yyyy' THEN make_date(y, 1, 1) + (d - 1) ELSE try(make_date(y, m, d)) END AS value
FROM fields
WHERE month(value) = m AND year(value) = y
