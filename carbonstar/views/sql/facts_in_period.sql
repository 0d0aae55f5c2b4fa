SELECT id_emission, kind, id_personnel, date_id, kg::DOUBLE AS kg, day
FROM facts JOIN calendar USING (date_id)
WHERE day BETWEEN '2024-05-01' AND '2024-09-30'
