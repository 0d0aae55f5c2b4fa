WITH staffed AS (
    SELECT office, count(DISTINCT id_personnel) AS employees FROM listed_staff GROUP BY office
), emitted AS (
    SELECT office, sum(kg) FILTER (kind = 'mission') AS trip_kg,
           sum(kg) FILTER (kind <> 'mission') AS purchase_kg, sum(kg) AS all_kg
    FROM trips_and_purchases JOIN listed_staff USING (id_personnel)
    GROUP BY office
)
SELECT office, employees,
       coalesce(trip_kg, 0) / 1000 AS mission_t,
       coalesce(purchase_kg, 0) / 1000 AS equipment_t,
       coalesce(all_kg, 0) / 1000 AS total_t,
       row_number() OVER (ORDER BY coalesce(all_kg, 0) DESC, office)::INT AS place
FROM staffed LEFT JOIN emitted USING (office)
