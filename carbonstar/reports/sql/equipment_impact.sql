SELECT coalesce(sum(kg), 0) / 1000 AS total_t
FROM purchases JOIN equipment USING (id_emission) JOIN staff USING (id_personnel)
JOIN calendar USING (date_id)
WHERE equipment_type = 'PC fixe sans ecran' AND job = 'Data Engineer'
  AND office IN ('PARIS', 'NEWYORK') AND day BETWEEN '2024-05-01' AND '2024-09-30'
