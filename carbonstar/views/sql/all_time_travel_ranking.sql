SELECT row_number() OVER (ORDER BY sum(kg) DESC, office)::INT AS place, office,
       sum(kg) / 1000 AS total_t
FROM trips JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
WHERE day IS NOT NULL
GROUP BY office
