WITH windows AS (
    SELECT id_personnel, day AS window_end, count(*) OVER last_year AS trips,
           sum(kg) OVER last_year AS window_kg
    FROM trips JOIN calendar USING (date_id)
    WHERE id_personnel IS NOT NULL AND kg IS NOT NULL AND day IS NOT NULL
    WINDOW last_year AS (PARTITION BY id_personnel ORDER BY day RANGE INTERVAL 364 DAYS PRECEDING)
)
SELECT id_personnel, window_end, trips, window_kg / 1000 AS peak_t
FROM windows
QUALIFY row_number() OVER (PARTITION BY id_personnel ORDER BY window_kg DESC, window_end) = 1
