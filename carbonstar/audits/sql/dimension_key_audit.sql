WITH repeated AS (
    SELECT table_name, key_value, count(*) AS copies, count(DISTINCT whole_row) AS variants
    FROM (
        SELECT 'dim_personnel', id_personnel, [*COLUMNS(*)] FROM dim_personnel
        UNION ALL SELECT 'dim_mission', id_mission, [*COLUMNS(*)] FROM dim_mission
        UNION ALL SELECT 'dim_materiel', id_materielinfo, [*COLUMNS(*)] FROM dim_materiel
        UNION ALL SELECT 'dim_date', date_id, [*COLUMNS(*)] FROM dim_date
    ) AS dimensions (table_name, key_value, whole_row)
    WHERE key_value IS NOT NULL
    GROUP BY ALL HAVING copies > 1
), uses (table_name, key_value, kg, used) AS (
    SELECT 'dim_personnel', id_personnel, kg, true FROM facts
    UNION ALL SELECT 'dim_mission', id_emission, kg, true FROM trips
    UNION ALL SELECT 'dim_materiel', id_emission, kg, true FROM purchases
    UNION ALL SELECT 'dim_date', date_id, kg, true FROM facts
)
SELECT table_name, key_value, copies, variants, count(used) AS facts,
       coalesce(sum(kg), 0) / 1000 * (copies - 1) AS excess_t
FROM repeated LEFT JOIN uses USING (table_name, key_value)
GROUP BY table_name, key_value, copies, variants
