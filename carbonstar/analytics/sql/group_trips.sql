SELECT office, destination, day AS trip_day, count(DISTINCT id_personnel) AS travellers,
       list_sort(list_distinct(list(mission_type))) AS mission_types,
       coalesce(sum(kg), 0) / 1000 AS total_t
FROM trips JOIN listed_staff USING (id_personnel) JOIN missions USING (id_emission)
JOIN calendar USING (date_id)
WHERE destination IS NOT NULL AND day IS NOT NULL
GROUP BY office, destination, day HAVING travellers >= 3
