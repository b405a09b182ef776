-- The volume-weighted chain ladder, without a tail.
WITH diagonal AS (
    SELECT accident_quarter, development AS latest_development, cumulative_paid AS paid_to_date,
           coalesce((SELECT product(factor) FROM development_factors f WHERE f.development > t.development), 1)
               AS factor_to_ultimate
    FROM paid_development_triangle t
    QUALIFY development = max(development) OVER (PARTITION BY accident_quarter)
)
SELECT *, paid_to_date * factor_to_ultimate AS ultimate, paid_to_date * (factor_to_ultimate - 1) AS reserve
FROM diagonal
