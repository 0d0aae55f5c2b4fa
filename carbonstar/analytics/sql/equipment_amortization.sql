WITH charges AS (
    SELECT office, equipment_type, day, kg, unnest(range(48)) AS months_old
    FROM purchases JOIN listed_staff USING (id_personnel) JOIN calendar USING (date_id)
    LEFT JOIN equipment USING (id_emission)
    WHERE day IS NOT NULL
)
SELECT office, equipment_type, strftime(day + to_months(months_old::INT), '%Y-%m') AS month,
       count(*) AS in_service, coalesce(sum(kg), 0) / 48 / 1000 AS amortized_t
FROM charges GROUP BY ALL
