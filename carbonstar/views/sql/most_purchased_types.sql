SELECT office, equipment_type AS most_purchased, count(*) AS purchases
FROM purchases JOIN listed_staff USING (id_personnel) LEFT JOIN equipment USING (id_emission)
GROUP BY office, equipment_type
QUALIFY row_number() OVER (PARTITION BY office ORDER BY count(*) DESC, equipment_type) = 1
