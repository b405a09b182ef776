-- The latest policies that cover at least one day.
SELECT * FROM latest_policies WHERE start_date <= coalesce(end_date, start_date)
