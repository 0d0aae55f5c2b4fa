WITH local_staff AS (
    SELECT * FROM staff WHERE office = 'PARIS'
), local_facts AS (
    SELECT * FROM trips_and_purchases JOIN local_staff USING (id_personnel)
), figures AS (
    SELECT 'employees' AS panel, count(DISTINCT id_personnel)::DOUBLE AS figure FROM local_staff
    UNION ALL SELECT 'mission_t', sum(kg) / 1000 FROM local_facts WHERE kind = 'mission'
    UNION ALL SELECT 'equipment_t', sum(kg) / 1000 FROM local_facts WHERE kind <> 'mission'
    UNION ALL SELECT 'total_t', sum(kg) / 1000 FROM local_facts
), bought AS (
    SELECT equipment_type, count(*) AS items, sum(kg) AS kg
    FROM local_facts LEFT JOIN equipment USING (id_emission)
    WHERE kind <> 'mission'
    GROUP BY ALL
), travelled AS (
    SELECT month, destination
    FROM local_facts JOIN missions USING (id_emission) JOIN calendar USING (date_id)
    WHERE kind = 'mission'
)
SELECT panel, 1 AS place, 'PARIS' AS office, NULL::VARCHAR AS label, coalesce(figure, 0) AS figure
FROM figures WHERE EXISTS (FROM local_staff)
UNION ALL
(SELECT 'most_purchased', 1, 'PARIS', equipment_type, items FROM bought
 ORDER BY items DESC, equipment_type LIMIT 1)
UNION ALL
(SELECT 'most_emitting', 1, 'PARIS', equipment_type, NULL FROM bought
 ORDER BY kg DESC, equipment_type LIMIT 1)
UNION ALL
SELECT 'month', row_number() OVER (ORDER BY month NULLS FIRST)::INT, 'PARIS', month, count(*)
FROM travelled GROUP BY month
UNION ALL
SELECT 'destination', row_number() OVER (ORDER BY count(*) DESC, destination)::INT AS place,
       'PARIS', destination, count(*)
FROM travelled GROUP BY destination QUALIFY place <= 5
