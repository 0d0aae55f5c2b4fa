WITH members AS (
    SELECT id_personnel, min(office) AS office
    FROM staff WHERE office IS NOT NULL AND id_personnel <> 'EMP-000000077'
    GROUP BY id_personnel
), booked AS (
    SELECT * FROM trips_and_purchases LEFT JOIN members USING (id_personnel)
), seats AS (
    SELECT *, count(*) OVER (PARTITION BY id_emission) AS party
    FROM (
        SELECT DISTINCT kind, id_emission, id_personnel, office
        FROM booked WHERE kind = 'mission' AND office IS NOT NULL
    )
), shared AS (
    SELECT seats.office, kg / coalesce(party, 1) / 1000 AS t
    FROM booked LEFT JOIN seats USING (kind, id_emission)
    WHERE booked.office IS NULL
), offices AS (
    SELECT office, count(*) AS employees,
           (SELECT coalesce(sum(kg), 0) / 1000 FROM booked WHERE office = m.office) AS direct_t,
           (SELECT coalesce(sum(t), 0) FROM shared WHERE office = m.office) AS traced_t,
           (SELECT coalesce(sum(t), 0) FROM shared WHERE office IS NULL)
               * count(*) / (SELECT count(*) FROM members) AS spread_t
    FROM members AS m GROUP BY office
)
SELECT *, direct_t + traced_t + spread_t AS total_t FROM offices
