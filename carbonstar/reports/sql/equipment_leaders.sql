WITH totals AS (
    SELECT office, equipment_type, count(*) AS bought, sum(kg) AS kg
    FROM purchases JOIN listed_staff USING (id_personnel) LEFT JOIN equipment USING (id_emission)
    GROUP BY ALL
)
SELECT office,
       first(equipment_type ORDER BY bought DESC, equipment_type) AS most_purchased,
       max(bought) AS purchases,
       first(equipment_type ORDER BY kg DESC, equipment_type) AS most_emitting
FROM totals
GROUP BY office
