-- The loss ratio of each month that has premiums.
SELECT *,
       (total_claims_paid + claims_reserved) / total_premiums_collected * 100 AS loss_ratio_percentage,
       CASE WHEN loss_ratio_percentage > 300 THEN 'EXTREME' WHEN loss_ratio_percentage > 150 THEN 'HIGH'
            ELSE 'NORMAL' END AS loss_ratio_flag
FROM monthly_amounts
WHERE total_premiums_collected > 0
