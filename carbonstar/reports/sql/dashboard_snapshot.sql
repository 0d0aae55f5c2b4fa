WITH charged AS (
    SELECT * FROM listed_staff LEFT JOIN trips_and_purchases USING (id_personnel)
), figures AS (
    SELECT office, count(DISTINCT id_personnel)::DOUBLE AS employees,
           coalesce(sum(kg) FILTER (kind = 'mission'), 0) / 1000 AS mission_t,
           coalesce(sum(kg) FILTER (kind <> 'mission'), 0) / 1000 AS equipment_t,
           coalesce(sum(kg), 0) / 1000 AS total_t
    FROM charged GROUP BY office
), bought AS (
    SELECT office, equipment_type, count(*) AS items, sum(kg) AS kg
    FROM charged LEFT JOIN equipment USING (id_emission)
    WHERE kind <> 'mission'
    GROUP BY ALL
), travelled AS (
    SELECT unnest([office, 'ALL_OFFICES']) AS office, month, destination
    FROM charged JOIN missions USING (id_emission) JOIN calendar USING (date_id)
    WHERE kind = 'mission'
)
SELECT office, panel, NULL::VARCHAR AS label, figure
FROM figures UNPIVOT (figure FOR panel IN (employees, mission_t, equipment_t, total_t))
UNION ALL
SELECT office, 'most_purchased', equipment_type, items FROM bought
QUALIFY row_number() OVER (PARTITION BY office ORDER BY items DESC, equipment_type) = 1
UNION ALL
SELECT office, 'most_emitting', equipment_type, kg / 1000 FROM bought
QUALIFY row_number() OVER (PARTITION BY office ORDER BY kg DESC, equipment_type) = 1
UNION ALL
SELECT office, 'month', month, count(*) FROM travelled GROUP BY office, month
UNION ALL
SELECT office, 'destination', destination, count(*) FROM travelled GROUP BY office, destination
QUALIFY row_number() OVER (PARTITION BY office ORDER BY count(*) DESC, destination) <= 5
