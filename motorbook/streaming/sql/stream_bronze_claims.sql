-- The stream ends at the table that one pass gives.
SELECT * FROM bronze_claims
