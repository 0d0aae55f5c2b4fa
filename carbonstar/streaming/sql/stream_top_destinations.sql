WITH visits AS (
    SELECT unnest([office, 'ALL_OFFICES']) AS office, destination
    FROM trips JOIN missions USING (id_emission) JOIN listed_staff USING (id_personnel)
    JOIN calendar USING (date_id)
)
SELECT office,
       row_number() OVER (PARTITION BY office ORDER BY count(*) DESC, destination)::INT AS place,
       destination, count(*) AS missions
FROM visits GROUP BY office, destination
QUALIFY place <= 5
