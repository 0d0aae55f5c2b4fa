SELECT mission_type,
       round_even(100 * sum(floor((day - birth_date) / 365.25)) / count(*), 0) / 100 AS mean_age,
       format('{:,.2f} ans', mean_age) AS age_text
FROM trips JOIN missions USING (id_emission) JOIN staff USING (id_personnel)
JOIN calendar USING (date_id)
WHERE day IS NOT NULL AND birth_date IS NOT NULL
GROUP BY mission_type
