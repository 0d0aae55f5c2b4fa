WITH aged AS (
    SELECT floor((day - birth_date) / 365.25) AS age
    FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
    JOIN calendar USING (date_id)
    WHERE mission_type = 'Vocational Training' AND day BETWEEN '2024-07-01' AND '2024-09-30'
)
SELECT coalesce(round_even(100 * sum(age) / count(age), 0) / 100, 0) AS mean_age FROM aged
