-- Typed claims from landed lines.
WITH claims AS (
    SELECT *, object ->> 'incident_date' AS incident, object ->> 'filed_date' AS filed
    FROM parsed_lines
    WHERE folder = 'claims' AND NOT is_blank
), texts AS (
    SELECT DISTINCT unnest([incident, filed]) AS text FROM claims
), dates AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '\d{4}.\d\d.\d\d') THEN try_strptime(text, ['%Y-%m-%d', '%Y/%m/%d'])
                WHEN regexp_full_match(text, '\d\d.\d\d.\d{4}')
                THEN try_strptime(text, ['%d-%m-%Y', '%m/%d/%Y', '%d/%m/%Y']) END::DATE AS value,
           try(make_date(text[7:]::INT, 1, 1) + (text[4:5]::INT - 1)) AS by_day_of_year,
           text = strftime(by_day_of_year, '%m-') || text[4:5] || strftime(by_day_of_year, '-%Y') AS fits_month
    FROM texts
)
SELECT file_name, line_no, object ->> 'claim_id' AS claim_id, object ->> 'policy_id' AS policy_id,
       coalesce(i.value, if(i.fits_month, i.by_day_of_year, NULL)) AS incident_date, f.value AS filed_date,
       try_cast(object ->> 'claim_amount' AS DOUBLE) AS claim_amount,
       upper(object ->> 'status') AS status, upper(object ->> 'claim_type') AS claim_type,
       if(object IS NULL, line_text, NULL) AS corrupt_record
FROM claims LEFT JOIN dates i ON i.text = incident LEFT JOIN dates f ON f.text = filed
