WITH monthly AS (
    SELECT office, date_trunc('month', day) AS first_day, sum(kg) AS kg
    FROM trips_and_purchases JOIN listed_staff USING (id_personnel) JOIN calendar USING (date_id)
    WHERE day IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM monthly
), filled AS (
    SELECT office, first_day, coalesce(kg, 0) AS kg
    FROM (SELECT DISTINCT office FROM monthly) CROSS JOIN span
    LEFT JOIN monthly USING (office, first_day)
)
SELECT office, strftime(first_day, '%Y-%m') AS month, kg / 1000 AS total_t,
       sum(kg) OVER (PARTITION BY office, year(first_day) ORDER BY first_day) / 1000
           AS year_to_date_t,
       if(row_number() OVER months >= 12, sum(kg) OVER (months ROWS 11 PRECEDING) / 1000, NULL)
           AS trailing_12_t,
       kg / nullif(lag(kg, 12) OVER months, 0) AS year_on_year
FROM filled
WINDOW months AS (PARTITION BY office ORDER BY first_day)
