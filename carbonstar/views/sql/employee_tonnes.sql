SELECT id_personnel, coalesce(sum(kg), 0) / 1000 AS total_t
FROM (SELECT DISTINCT id_personnel FROM staff WHERE id_personnel IS NOT NULL)
LEFT JOIN facts USING (id_personnel)
GROUP BY id_personnel
