SELECT avg(floor((day - birth_date) / 365.25)) AS mean_age
FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
JOIN calendar USING (date_id)
