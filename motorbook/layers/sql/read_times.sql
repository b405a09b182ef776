-- Each readable update time and reading time, with the first pattern that reads it.
WITH texts AS (
    SELECT 'updated_at' AS column_name, updated_at AS text FROM raw_customers
    UNION SELECT 'timestamp', "timestamp" FROM raw_telematics
), patterns(precedence, pattern, reads_readings) AS (
    VALUES (1, 'yyyy-MM-dd HH:mm:ss', true), (2, 'yyyy-MM-dd''T''HH:mm:ss', true),
           (3, 'yyyy-MM-dd HH:mm:ss.SSS', false), (4, 'yyyy-MM-dd''T''HH:mm:ss.SSS', false),
           (5, 'dd-MM-yyyy HH:mm:ss', true), (6, 'MM/dd/yyyy HH:mm:ss', true),
           (7, 'yyyy/MM/dd HH:mm:ss', true), (8, 'dd/MM/yyyy HH:mm:ss', true),
           (9, 'yyyy-MM-dd HH:mm', false), (10, 'dd-MM-yyyy HH:mm', false), (11, 'MM/dd/yyyy HH:mm', false),
           (12, 'yyyy/MM/dd HH:mm', false), (13, 'dd/MM/yyyy HH:mm', false)
), year_first AS (
    SELECT column_name, text, precedence, pattern,
           concat_ws('-', substr(text, strpos(pattern, 'yyyy'), 4), substr(text, strpos(pattern, 'MM'), 2),
                     substr(text, strpos(pattern, 'dd'), 2)) || substr(text, 11) AS rewritten
    FROM texts JOIN patterns
      ON regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '\.9{1,3}$', '.999')
         = replace(regexp_replace(pattern, '[yMdHmsS]', '9', 'g'), '''', '')
    WHERE reads_readings OR column_name = 'updated_at'
    UNION ALL
    SELECT column_name, text, 14, 'lenient', trim(text, E' \t\r\n') FROM texts
), fields AS (
    SELECT *, regexp_extract(
        rewritten,
        '^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T]([01]?\d|2[0-3])(?::([0-5]?\d)(?::([0-5]?\d)(?:\.(\d{1,6}))?'
            || '(?:Z|([+-])(\d\d):(\d\d))?)?)?)?)?)?$',
        ['y', 'm', 'd', 'hour', 'minute', 'second', 'fraction', 'sign', 'zone_hours', 'zone_minutes']) AS f
    FROM year_first
), readings AS (
    SELECT column_name, text, precedence, pattern,
           try(make_timestamp(f.y::INT, coalesce(nullif(f.m, ''), '1')::INT, coalesce(nullif(f.d, ''), '1')::INT,
                              ('0' || f.hour)::INT, ('0' || f.minute)::INT, ('0' || f.second)::INT))
           + to_microseconds(rpad(f.fraction, 6, '0')::INT)
           - to_minutes((f.sign || '1')::INT * (('0' || f.zone_hours)::INT * 60 + ('0' || f.zone_minutes)::INT))
           AS value
    FROM fields
)
SELECT column_name, text, arg_min(pattern, precedence) AS pattern, arg_min(value, precedence) AS value
FROM readings
WHERE value IS NOT NULL
GROUP BY column_name, text
