WITH activity AS (
    SELECT 'mission_impact' AS form, mission_type AS category, id_personnel, date_id, kg
    FROM trips JOIN missions USING (id_emission)
    UNION ALL
    SELECT 'equipment_impact', equipment_type, id_personnel, date_id, kg
    FROM purchases JOIN equipment USING (id_emission)
), asked AS (
    SELECT *, unnest(if(form_name = 'mission_impact', selected_types, [categories[1]])) AS wanted
    FROM requests WHERE form_name IN ('equipment_impact', 'mission_impact')
), answered AS (
    SELECT request_id, sum(kg) AS kg
    FROM activity JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
    JOIN asked ON form = form_name AND category = wanted AND day BETWEEN start_date AND end_date
    WHERE list_contains(selected_jobs, job) AND list_contains(selected_offices, office)
    GROUP BY request_id
)
SELECT DISTINCT request_id, coalesce(kg, 0) / 1000 AS total_t
FROM asked LEFT JOIN answered USING (request_id)
