WITH running AS (
    SELECT id_personnel, year, loaded_at,
           sum(kg) OVER (PARTITION BY id_personnel, year ORDER BY loaded_at) AS so_far
    FROM trips JOIN calendar USING (date_id)
    WHERE id_personnel IS NOT NULL AND kg IS NOT NULL AND day IS NOT NULL
)
SELECT id_personnel, year, min(loaded_at) AS crossed_at,
       first(so_far ORDER BY loaded_at) / 1000 AS crossed_t
FROM running WHERE so_far > 20000
GROUP BY id_personnel, year
