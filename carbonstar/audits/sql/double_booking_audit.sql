WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY type_emission, id_emission, id_personnel ORDER BY loaded_at, kg
    ) AS arrival
    FROM facts
    WHERE type_emission IS NOT NULL AND id_emission IS NOT NULL AND id_personnel IS NOT NULL
)
SELECT type_emission, id_emission, id_personnel, count(*) AS copies,
       count(DISTINCT {'date_id': date_id, 'kg': kg}) AS variants,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       coalesce(sum(kg) FILTER (arrival > 1), 0) / 1000 AS excess_t
FROM numbered
GROUP BY ALL HAVING copies > 1
