SELECT mission_type, (10 * floor(floor((day - birth_date) / 365.25) / 10))::INT AS age_band,
       count(*) AS trips, count(DISTINCT id_personnel) AS travellers,
       coalesce(sum(kg), 0) / 1000 AS total_t
FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
JOIN calendar USING (date_id)
GROUP BY ALL
