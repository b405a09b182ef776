-- Merging batch by batch ends at the dimension that one pass gives.
SELECT * FROM dim_customers
