WITH routes AS (
    SELECT office, destination, count(*) AS trips, sum(kg) AS route_kg
    FROM trips JOIN listed_staff USING (id_personnel) JOIN missions USING (id_emission)
    GROUP BY ALL HAVING route_kg > 0
)
SELECT office, destination, trips, route_kg / 1000 AS total_t,
       row_number() OVER heaviest::INT AS place,
       sum(route_kg) OVER heaviest / sum(route_kg) OVER whole AS cumulative_share,
       sum(route_kg) OVER heaviest - route_kg < 0.8 * sum(route_kg) OVER whole AS core
FROM routes
WINDOW whole AS (PARTITION BY office),
       heaviest AS (PARTITION BY office ORDER BY route_kg DESC, destination)
