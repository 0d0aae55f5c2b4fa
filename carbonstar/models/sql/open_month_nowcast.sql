WITH arrivals AS (
    SELECT office, month, date_trunc('month', day)::DATE AS month_start, kg,
           loaded_utc::DATE AS arrived_on, arrived_on <= DATE '2024-09-30' AS known
    FROM trips_and_purchases JOIN listed_staff USING (id_personnel) JOIN calendar USING (date_id)
), months AS (
    SELECT office, month, DATE '2024-09-30' - month_start AS age,
           coalesce(sum(kg) FILTER (known), 0) / 1000 AS known_t,
           coalesce(sum(kg), 0) / 1000 AS final_t
    FROM arrivals WHERE month BETWEEN '2024-04' AND '2024-09'
    GROUP BY ALL
), delays AS (
    SELECT arrived_on - month_start AS delay FROM arrivals WHERE known AND month < '2024-04'
)
SELECT office, month, known_t, completeness, known_t / nullif(completeness, 0) AS expected_t, final_t
FROM (SELECT *, (SELECT avg((delay <= age)::INT) FROM delays) AS completeness FROM months)
