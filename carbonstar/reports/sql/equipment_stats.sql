SELECT office, equipment_type, count(*) AS purchases, sum(kg)::DOUBLE AS total_kg,
       avg(kg) AS mean_kg, sum(kg) / nullif(sum(sum(kg)) OVER (PARTITION BY office), 0) AS kg_share
FROM purchases JOIN listed_staff USING (id_personnel) LEFT JOIN equipment USING (id_emission)
GROUP BY office, equipment_type
