-- Each readable date text with its value as an ordinary, an incident and a repaired incident date.
SELECT text,
       arg_min(value, precedence) FILTER (precedence <> 3) AS value,
       arg_min(value, precedence) FILTER (pattern <> 'MM-dd-yyyy') AS incident_value,
       arg_min(value, precedence) FILTER (pattern <> 'MM-DD-yyyy') AS repaired_value
FROM date_readings
GROUP BY text
