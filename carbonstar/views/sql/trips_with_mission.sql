SELECT id_emission, kind, id_personnel, date_id, kg::DOUBLE AS kg, mission_type, destination
FROM trips JOIN missions USING (id_emission)
