SELECT id_emission, kind, id_personnel, date_id, kg::DOUBLE AS kg, office
FROM facts JOIN listed_staff USING (id_personnel)
