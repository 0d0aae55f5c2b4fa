SELECT row_number() OVER (ORDER BY coalesce(sum(kg), 0) DESC, office)::INT AS place, office,
       coalesce(sum(kg), 0) / 1000 AS total_t
FROM listed_staff LEFT JOIN trips_and_purchases USING (id_personnel)
GROUP BY office
