WITH yearly AS (
    SELECT * FROM trips_and_purchases JOIN calendar USING (date_id) WHERE year = 2024
)
SELECT office, job, count(DISTINCT id_personnel) AS employees,
       count(DISTINCT id_personnel) FILTER (kind = 'mission') AS travellers,
       coalesce(sum(kg), 0) / 1000 AS total_t, total_t / employees AS t_per_employee
FROM staff LEFT JOIN yearly USING (id_personnel)
WHERE id_personnel IS NOT NULL
GROUP BY office, job
