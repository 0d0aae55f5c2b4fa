SELECT view, n AS rows_before, n AS rows_after
FROM (
    SELECT 'mission', count(*) FROM dim_mission
    UNION ALL SELECT 'materiel', count(*) FROM dim_materiel
    UNION ALL SELECT 'personnel', count(*) FROM dim_personnel
    UNION ALL SELECT 'date', count(*) FROM dim_date
    UNION ALL SELECT 'emission_fact', count(*) FROM dim_emission_fact
) AS counts (view, n)
