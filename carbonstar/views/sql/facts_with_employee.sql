SELECT id_emission, kind, id_personnel, date_id, kg::DOUBLE AS kg, office, job
FROM facts JOIN staff USING (id_personnel)
