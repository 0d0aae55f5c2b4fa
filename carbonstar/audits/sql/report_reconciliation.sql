WITH date_keys AS (
    SELECT date_id, count(day) AS dated_rows, count(*) FILTER (year = 2024) AS rows_in_year
    FROM calendar GROUP BY date_id
), joined AS (
    SELECT office, kg, coalesce(dated_rows, 0) > 0 AS dated, coalesce(rows_in_year, 0) AS n,
           coalesce(kind IN ('mission', 'materiel_informatique')
               AND office IN (SELECT office FROM listed_staff), false) AS covered
    FROM facts JOIN staff USING (id_personnel) LEFT JOIN date_keys USING (date_id)
)
SELECT office,
       coalesce(sum(kg) FILTER (covered), 0) / 1000 AS footprint_t,
       coalesce(sum(kg) FILTER (covered AND NOT dated), 0) / 1000 AS undated_t,
       coalesce(sum(kg) FILTER (covered AND dated AND n = 0), 0) / 1000 AS other_period_t,
       coalesce(sum(kg * (n - 1)) FILTER (covered AND n > 1), 0) / 1000 AS repeated_t,
       coalesce(sum(kg * n) FILTER (NOT covered), 0) / 1000 AS uncovered_t,
       coalesce(sum(kg * n), 0) / 1000 AS ranking_t
FROM joined GROUP BY office
