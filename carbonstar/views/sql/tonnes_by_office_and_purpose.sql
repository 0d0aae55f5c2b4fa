SELECT office, mission_type, sum(kg) / 1000 AS total_t
FROM trips JOIN staff USING (id_personnel) JOIN missions USING (id_emission)
GROUP BY ALL
