WITH numbered_facts AS (
    SELECT id_personnel, kg, id_emission IS NULL OR row_number() OVER (
        PARTITION BY kind, id_emission, id_personnel ORDER BY loaded_at, kg
    ) = 1 AS is_original
    FROM trips_and_purchases
), numbered_staff AS (
    SELECT *, row_number() OVER (PARTITION BY id_personnel, office) = 1 AS is_first
    FROM listed_staff
)
SELECT office, coalesce(sum(kg), 0) / 1000 AS reported_t,
       coalesce(sum(kg) FILTER (NOT is_first), 0) / 1000 AS repeated_staff_t,
       coalesce(sum(kg) FILTER (is_first AND NOT is_original), 0) / 1000 AS double_booked_t,
       coalesce(sum(kg) FILTER (is_first AND is_original), 0) / 1000 AS cleaned_t
FROM numbered_staff LEFT JOIN numbered_facts USING (id_personnel)
GROUP BY office
