-- A spell starts on a covered day whose eve isn't covered; each policy belongs to the last such day up to its start.
WITH terms AS (
    SELECT * FROM policy_terms WHERE customer_id IS NOT NULL AND vehicle_id IS NOT NULL
), beginnings AS (
    SELECT DISTINCT customer_id, vehicle_id, start_date AS spell_start
    FROM terms t
    WHERE NOT EXISTS (
        SELECT 1 FROM terms o
        WHERE o.customer_id = t.customer_id AND o.vehicle_id = t.vehicle_id
          AND t.start_date - 1 BETWEEN o.start_date AND coalesce(o.end_date, DATE 'infinity'))
), spells AS (
    SELECT b.*, if(count(end_date) = count(*), max(end_date), NULL) AS spell_end, count(*) AS policy_count
    FROM terms t
    ASOF JOIN beginnings b
      ON b.customer_id = t.customer_id AND b.vehicle_id = t.vehicle_id AND t.start_date >= b.spell_start
    GROUP BY ALL
)
SELECT *,
       (spell_start - lag(spell_end) OVER (PARTITION BY customer_id, vehicle_id ORDER BY spell_start) - 1)::INT
           AS lapse_days_before
FROM spells
