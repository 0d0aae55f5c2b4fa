WITH keyed AS (
    SELECT 'dim_mission' AS table_name, mission_type AS category, id_emission,
           count(kind) AS booked, count(kg) AS priced
    FROM missions LEFT JOIN trips USING (id_emission) GROUP BY ALL
    UNION ALL
    SELECT 'dim_materiel', equipment_type, id_emission, count(kind), count(kg)
    FROM equipment LEFT JOIN purchases USING (id_emission) GROUP BY ALL
)
SELECT table_name, category, count(*) AS known, count(*) FILTER (booked = 0) AS no_fact,
       count(*) FILTER (booked > 0 AND priced = 0) AS no_amount,
       (known - no_fact - no_amount) / known AS coverage
FROM keyed WHERE id_emission IS NOT NULL
GROUP BY table_name, category
