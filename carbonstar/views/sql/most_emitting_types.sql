SELECT office, equipment_type AS most_emitting, sum(kg) / 1000 AS total_t
FROM purchases JOIN listed_staff USING (id_personnel) LEFT JOIN equipment USING (id_emission)
GROUP BY office, equipment_type
QUALIFY row_number() OVER (PARTITION BY office ORDER BY sum(kg) DESC, equipment_type) = 1
