-- The stream ends at the scores that one pass gives.
SELECT * FROM policy_risk
