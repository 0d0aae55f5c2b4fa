WITH travellers AS (
    SELECT office, sum(kg) AS x
    FROM trips JOIN listed_staff USING (id_personnel) JOIN calendar USING (date_id)
    WHERE year = 2024
    GROUP BY office, id_personnel HAVING x > 0
), candidates AS (
    -- The limit that meets the target if exactly the k largest are capped. The highest is right.
    SELECT office, x, row_number() OVER largest AS k,
           sum(x) OVER largest - 0.2 * sum(x) OVER (PARTITION BY office) AS left_for_them
    FROM travellers
    WINDOW largest AS (PARTITION BY office ORDER BY x DESC ROWS UNBOUNDED PRECEDING)
)
SELECT office, count(*) AS travellers, sum(x) / 1000 AS total_t,
       max(left_for_them / k) / 1000 AS cap_t, count(*) FILTER (x * k > left_for_them) AS capped
FROM candidates GROUP BY office
