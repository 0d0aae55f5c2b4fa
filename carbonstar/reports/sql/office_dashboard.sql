WITH charged AS (
    SELECT * FROM trips_and_purchases JOIN listed_staff USING (id_personnel)
), offices AS (
    SELECT *, row_number() OVER (ORDER BY coalesce(total_kg, 0) DESC, office)::INT AS place
    FROM (SELECT office, count(DISTINCT id_personnel) AS employees FROM listed_staff GROUP BY ALL)
    LEFT JOIN (
        SELECT office, sum(kg) AS total_kg, sum(kg) FILTER (kind = 'mission') AS mission_kg,
               sum(kg) FILTER (kind <> 'mission') AS equipment_kg
        FROM charged GROUP BY ALL
    ) USING (office)
), bought AS (
    SELECT office, place, equipment_type, count(*) AS items, sum(kg) AS kg
    FROM charged JOIN offices USING (office) LEFT JOIN equipment USING (id_emission)
    WHERE kind <> 'mission'
    GROUP BY ALL
), travelled AS (
    SELECT month, destination
    FROM charged JOIN missions USING (id_emission) JOIN calendar USING (date_id)
    WHERE kind = 'mission'
)
SELECT 'employees' AS panel, place, office, NULL::VARCHAR AS label, employees::DOUBLE AS figure
FROM offices
UNION ALL SELECT 'mission_t', place, office, NULL, coalesce(mission_kg, 0) / 1000 FROM offices
UNION ALL SELECT 'equipment_t', place, office, NULL, coalesce(equipment_kg, 0) / 1000 FROM offices
UNION ALL SELECT 'total_t', place, office, NULL, coalesce(total_kg, 0) / 1000 FROM offices
UNION ALL
SELECT 'most_purchased', place, office, equipment_type, items
FROM bought QUALIFY row_number() OVER (PARTITION BY office ORDER BY items DESC, equipment_type) = 1
UNION ALL
SELECT 'most_emitting', place, office, equipment_type, NULL
FROM bought QUALIFY row_number() OVER (PARTITION BY office ORDER BY kg DESC, equipment_type) = 1
UNION ALL
SELECT 'month', row_number() OVER (ORDER BY month NULLS FIRST)::INT, 'ALL_OFFICES', month, count(*)
FROM travelled GROUP BY month
UNION ALL
SELECT 'destination', row_number() OVER (ORDER BY count(*) DESC, destination)::INT AS place,
       'ALL_OFFICES', destination, count(*)
FROM travelled GROUP BY destination QUALIFY place <= 5
