SELECT floor((day - birth_date) / 365.25)::INT AS age, count(*) AS trips
FROM trips JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
GROUP BY ALL
