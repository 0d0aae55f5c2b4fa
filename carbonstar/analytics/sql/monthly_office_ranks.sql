WITH placed AS (
    SELECT month, last_day(day) AS month_end, office, sum(kg) / 1000 AS total_t,
           row_number() OVER (PARTITION BY month ORDER BY sum(kg) DESC, office)::INT AS place
    FROM facts JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
    WHERE day IS NOT NULL
    GROUP BY month, month_end, office
)
SELECT this.month, this.office, this.total_t, this.place,
       earlier.place - this.place AS places_gained
FROM placed AS this
LEFT JOIN placed AS earlier
    ON last_day(earlier.month_end + 1) = this.month_end
   AND earlier.office IS NOT DISTINCT FROM this.office
