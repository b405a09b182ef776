-- Each accident quarter's undeveloped premium times the loss ratio on all developed premium.
WITH premiums AS (
    SELECT date_trunc('quarter', earned_month)::DATE AS accident_quarter, sum(earned_premium) AS earned_premium
    FROM balance_sheet_premiums GROUP BY 1
), aged AS (
    SELECT premiums.*, coalesce(ladder.paid_to_date, 0) AS paid_to_date,
           coalesce((SELECT product(factor) FROM development_factors
                     WHERE development > date_diff('quarter', premiums.accident_quarter, DATE '2025-10-01')), 1)
               AS ahead
    FROM premiums LEFT JOIN chain_ladder_reserves ladder USING (accident_quarter)
), quarters AS (
    SELECT * EXCLUDE (ahead), if(ahead > 0, 1 / ahead, 1) AS developed_share,
           paid_to_date * (ahead - 1) AS chain_ladder_reserve
    FROM aged
), with_totals AS (
    SELECT *, sum(paid_to_date) OVER () AS paid, sum(earned_premium * developed_share) OVER () AS premium FROM quarters
)
SELECT * EXCLUDE (paid, premium), if(premium > 0, paid / premium, 0) AS expected_loss_ratio,
       expected_loss_ratio * earned_premium * (1 - developed_share) AS reserve
FROM with_totals
