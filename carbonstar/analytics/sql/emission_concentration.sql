WITH totals AS (
    SELECT office, greatest(sum(kg) FILTER (year = 2024), 0) AS x
    FROM listed_staff
    LEFT JOIN (FROM trips_and_purchases JOIN calendar USING (date_id)) USING (id_personnel)
    WHERE id_personnel IS NOT NULL
    GROUP BY office, id_personnel
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY office ORDER BY x) AS i,
           count(*) OVER (PARTITION BY office) AS n
    FROM totals
)
SELECT office, n AS employees, max(x) FILTER (i = ceil(n / 2)) / 1000 AS median_t,
       sum(x) FILTER (i > n - ceil(n / 10)) / nullif(sum(x), 0) AS top_tenth_share,
       sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS gini
FROM placed GROUP BY office, n
