WITH purchase_days AS (
    SELECT DISTINCT id_personnel, equipment_type, day, year
    FROM purchases JOIN equipment USING (id_emission) JOIN calendar USING (date_id)
    WHERE id_personnel IS NOT NULL AND equipment_type IS NOT NULL AND day IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY id_personnel, equipment_type ORDER BY day) AS gap
    FROM purchase_days QUALIFY gap IS NOT NULL
)
SELECT equipment_type, year, count(*) AS renewals, avg(gap) AS mean_gap_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2]::INT AS median_gap_days,
       count(*) FILTER (gap < 365) AS early_renewals
FROM gaps GROUP BY equipment_type, year
