SELECT id_personnel,
       coalesce(sum(kg) FILTER (kind = 'mission'), 0) / 1000 AS mission_t,
       coalesce(sum(kg) FILTER (kind <> 'mission'), 0) / 1000 AS equipment_t,
       coalesce(sum(kg), 0) / 1000 AS total_t
FROM trips_and_purchases GROUP BY id_personnel
