WITH asked AS (
    SELECT request_id, start_date, end_date, unnest(selected_types) AS wanted
    FROM requests WHERE form_name = 'mean_traveller_age'
), aged AS (
    SELECT mission_type, day, floor((day - birth_date) / 365.25) AS age
    FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
    JOIN calendar USING (date_id)
)
SELECT request_id, count(age) AS ages,
       coalesce(round_even(100 * sum(age) / count(age), 0) / 100, 0) AS mean_age
FROM asked LEFT JOIN aged ON mission_type = wanted AND day BETWEEN start_date AND end_date
GROUP BY request_id
