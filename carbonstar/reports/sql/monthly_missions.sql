SELECT month, count(*) AS missions
FROM trips JOIN missions USING (id_emission) JOIN listed_staff USING (id_personnel)
JOIN calendar USING (date_id)
GROUP BY month
