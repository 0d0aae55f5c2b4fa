SELECT id_emission, kind, id_personnel, date_id, kg::DOUBLE AS kg, equipment_type
FROM purchases LEFT JOIN equipment USING (id_emission)
