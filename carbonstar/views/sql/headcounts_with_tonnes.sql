SELECT office, employees, kind, total_t
FROM (SELECT office, count(DISTINCT id_personnel) AS employees FROM listed_staff GROUP BY office)
LEFT JOIN (
    SELECT office, kind, sum(kg) / 1000 AS total_t
    FROM trips_and_purchases JOIN listed_staff USING (id_personnel) GROUP BY ALL
) USING (office)
