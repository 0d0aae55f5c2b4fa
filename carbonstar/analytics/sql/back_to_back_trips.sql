WITH daily AS (
    SELECT id_personnel, destination, day, count(*) AS n, sum(kg) AS kg,
           coalesce(day - lag(day) OVER (PARTITION BY id_personnel, destination ORDER BY day) > 7,
                    true) AS starts_run
    FROM trips JOIN missions USING (id_emission) JOIN calendar USING (date_id)
    WHERE id_personnel IS NOT NULL AND destination IS NOT NULL AND day IS NOT NULL
    GROUP BY id_personnel, destination, day
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY id_personnel, destination ORDER BY day) AS run
    FROM daily
)
SELECT id_personnel, destination, min(day) AS first_day, max(day) AS last_day,
       count(*) AS travel_days, sum(n)::BIGINT AS trips, coalesce(sum(kg), 0) / 1000 AS total_t,
       coalesce(sum(kg) FILTER (NOT starts_run), 0) / 1000 AS avoidable_t
FROM numbered GROUP BY id_personnel, destination, run HAVING travel_days >= 2
