SELECT row_number() OVER (ORDER BY sum(kg) DESC, destination)::INT AS place, destination,
       sum(kg) / 1000 AS total_t
FROM trips JOIN missions USING (id_emission)
GROUP BY destination
QUALIFY place <= 10
