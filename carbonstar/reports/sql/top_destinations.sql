SELECT row_number() OVER (ORDER BY count(*) DESC, destination)::INT AS place, destination,
       count(*) AS missions
FROM trips JOIN missions USING (id_emission) JOIN listed_staff USING (id_personnel)
JOIN calendar USING (date_id)
GROUP BY destination
QUALIFY place <= 5
