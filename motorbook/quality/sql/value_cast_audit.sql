-- Missing, unreadable and readable values of each number and boolean column.
WITH numbers AS (
    SELECT unnest(['premium_amount', 'coverage_limit']) AS column_name, unnest([premium_amount, coverage_limit]) AS text
    FROM raw_policies
    UNION ALL SELECT 'claim_amount', claim_amount FROM raw_claims
    UNION ALL SELECT 'amount_paid', amount_paid FROM raw_payouts
    UNION ALL SELECT unnest(['speed', 'mileage']), unnest([speed, mileage]) FROM raw_telematics
), judged AS (
    SELECT column_name, text, try_cast(text AS DOUBLE) IS NOT NULL AS is_readable FROM numbers
    UNION ALL
    SELECT 'credit_score', credit_score, regexp_full_match(credit_score, '\s*[+-]?\d*\.?\d*\s*')
           AND try_cast(trunc(try_cast(credit_score AS DOUBLE)) AS INT) IS NOT NULL
    FROM raw_customers
    UNION ALL
    SELECT 'hard_braking_event', hard_braking_event,
           regexp_full_match(lower(hard_braking_event), '\s*(t|true|y|yes|1|f|false|n|no|0)\s*')
    FROM raw_telematics
), commonest AS (
    SELECT column_name, text AS bad_text, count(*) AS copies
    FROM judged
    WHERE text IS NOT NULL AND NOT is_readable
    GROUP BY column_name, text
    QUALIFY 1 = row_number() OVER (PARTITION BY column_name ORDER BY copies DESC, text)
), audited AS (
    SELECT unnest(['credit_score', 'premium_amount', 'coverage_limit', 'claim_amount', 'amount_paid', 'speed',
                   'mileage', 'hard_braking_event']) AS column_name
)
SELECT a.column_name,
       count(j.column_name) - count(text) AS missing_count,
       count(text) FILTER (NOT is_readable) AS unreadable_count,
       count(text) FILTER (is_readable) AS readable_count,
       any_value(bad_text) AS commonest_unreadable, coalesce(any_value(copies), 0) AS commonest_count
FROM audited a
LEFT JOIN judged j ON j.column_name = a.column_name
LEFT JOIN commonest c ON c.column_name = a.column_name
GROUP BY a.column_name
