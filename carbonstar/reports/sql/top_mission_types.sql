SELECT row_number() OVER (ORDER BY sum(kg) DESC, mission_type)::INT AS place, mission_type,
       sum(kg) / 1000 AS total_t
FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
JOIN calendar USING (date_id)
WHERE job = 'Business Executive' AND office IN ('PARIS', 'LONDON', 'BERLIN') AND month = '2024-06'
GROUP BY mission_type
QUALIFY place <= 3
