SELECT office, month, count(*) AS missions,
       count(*) FILTER (loaded_utc >= last_day(day) + 11) AS late_missions
FROM trips JOIN missions USING (id_emission) JOIN listed_staff USING (id_personnel)
JOIN calendar USING (date_id)
WHERE day IS NOT NULL
GROUP BY office, month
