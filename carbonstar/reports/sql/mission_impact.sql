SELECT coalesce(sum(kg), 0) / 1000 AS total_t
FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
JOIN calendar USING (date_id)
WHERE mission_type = 'Vocational Training' AND job = 'Business Executive'
  AND office = 'LOSANGELES' AND month = '2024-07'
