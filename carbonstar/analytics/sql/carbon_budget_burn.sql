WITH daily AS (
    SELECT office, year, day,
           coalesce(sum(sum(kg) FILTER (year = 2023)) OVER (PARTITION BY office), 0) AS budget,
           coalesce(sum(sum(kg) FILTER (year = 2024)) OVER (PARTITION BY office), 0) AS used,
           coalesce(sum(sum(kg) FILTER (year = 2024)) OVER (PARTITION BY office ORDER BY day), 0)
               AS so_far
    FROM trips_and_purchases JOIN listed_staff USING (id_personnel) JOIN calendar USING (date_id)
    WHERE year IN (2023, 2024)
    GROUP BY office, year, day
)
SELECT office, budget / 1000 AS budget_t, used / 1000 AS used_t,
       (budget - used) / 1000 AS remaining_t,
       min(day) FILTER (year = 2024 AND so_far > budget) AS exceeded_on
FROM daily GROUP BY office, budget, used
