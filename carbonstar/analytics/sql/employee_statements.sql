WITH totals AS (
    SELECT id_personnel, office,
           count(*) FILTER (year = 2024 AND kind = 'mission') AS trips,
           count(*) FILTER (year = 2024 AND kind <> 'mission') AS purchases,
           coalesce(sum(kg) FILTER (year = 2024), 0) AS this_kg,
           coalesce(sum(kg) FILTER (year = 2023), 0) AS previous_kg
    FROM listed_staff
    LEFT JOIN (FROM trips_and_purchases JOIN calendar USING (date_id)) USING (id_personnel)
    WHERE id_personnel IS NOT NULL
    GROUP BY ALL
)
SELECT id_personnel, office, trips, purchases, this_kg / 1000 AS total_t,
       previous_kg / 1000 AS previous_t,
       (rank() OVER (PARTITION BY office ORDER BY this_kg) - 1)
           / count(*) OVER (PARTITION BY office) AS share_below
FROM totals
