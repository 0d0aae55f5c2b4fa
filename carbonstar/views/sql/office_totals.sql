SELECT office, count(*) AS facts, coalesce(sum(kg), 0) / 1000 AS total_t
FROM facts JOIN staff USING (id_personnel)
GROUP BY office
