WITH cells AS (
    SELECT 'dim_emission_fact' AS table_name, column_name, cell FROM dim_emission_fact
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (id_emission, type_emission, id_personnel, date_id, kg_co2e))
    UNION ALL
    SELECT 'dim_personnel', column_name, cell FROM dim_personnel
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (id_personnel, office_localisation, fonction_personnel, dt_naiss))
    UNION ALL
    SELECT 'dim_mission', column_name, cell FROM dim_mission
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (id_mission, type_mission, ville_destination, commentaire))
    UNION ALL
    SELECT 'dim_materiel', column_name, cell FROM dim_materiel
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id_materielinfo, type_materiel))
    UNION ALL
    SELECT 'dim_date', column_name, cell FROM dim_date
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (date_id, date_emission))
)
SELECT table_name, column_name,
       count(present) AS row_count,
       count(present) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       coalesce(sum(length(cell)), 0)::BIGINT AS char_count,
       count(cell) FILTER (column_name = 'kg_co2e' AND kg IS NULL
           OR column_name IN ('dt_naiss', 'date_emission') AND parsed IS NULL) AS unreadable
FROM (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE starts_with(table_name, 'dim_') AND data_type = 'VARCHAR'
)
LEFT JOIN (SELECT table_name, column_name, nullif(cell, '') AS cell, true AS present FROM cells)
    USING (table_name, column_name)
LEFT JOIN amounts ON cell = kg_co2e
LEFT JOIN dates ON cell = raw
GROUP BY ALL
