SELECT office, count(DISTINCT id_personnel) AS employees,
       coalesce(sum(kg) FILTER (kind = 'mission'), 0) / 1000 AS mission_t,
       coalesce(sum(kg) FILTER (kind <> 'mission'), 0) / 1000 AS equipment_t,
       coalesce(sum(kg), 0) / 1000 AS total_t
FROM listed_staff LEFT JOIN trips_and_purchases USING (id_personnel)
GROUP BY office
