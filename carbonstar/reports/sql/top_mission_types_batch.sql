SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY sum(kg) DESC, mission_type)::INT
           AS place,
       mission_type, sum(kg) / 1000 AS total_t
FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
JOIN calendar USING (date_id)
JOIN requests ON form_name = 'top_mission_types' AND month = strftime(start_date, '%Y-%m')
WHERE list_contains(selected_jobs, job) AND list_contains(selected_offices, office)
GROUP BY request_id, top_n, mission_type
QUALIFY place <= coalesce(top_n, 3)
