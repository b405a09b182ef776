-- Monthly amounts on a gapless calendar, with their sums over twelve months.
WITH calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM monthly_amounts
), months AS (
    SELECT month, coalesce(total_premiums_collected, 0) AS total_premiums_collected,
           coalesce(total_claims_paid, 0) AS total_claims_paid, coalesce(claims_reserved, 0) AS claims_reserved
    FROM calendar LEFT JOIN monthly_amounts USING (month)
)
SELECT *,
       sum(total_premiums_collected) OVER last_year AS trailing_premiums,
       sum(total_claims_paid + claims_reserved) OVER last_year AS trailing_claims,
       if(trailing_premiums > 0, trailing_claims / trailing_premiums * 100, 0) AS trailing_loss_ratio_percentage
FROM months
WINDOW last_year AS (ORDER BY month ROWS 11 PRECEDING)
