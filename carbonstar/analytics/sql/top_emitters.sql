WITH routes AS (
    SELECT office, year, id_personnel, destination, count(*) AS n, sum(kg) AS kg
    FROM trips JOIN listed_staff USING (id_personnel) JOIN missions USING (id_emission)
    JOIN calendar USING (date_id)
    WHERE kg IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT office, year,
       row_number() OVER (PARTITION BY office, year ORDER BY sum(kg) DESC, id_personnel)::INT
           AS place,
       id_personnel, sum(n)::BIGINT AS trips, sum(kg) / 1000 AS total_t,
       first(destination ORDER BY kg DESC, destination) AS main_destination
FROM routes GROUP BY office, year, id_personnel
QUALIFY place <= 10
