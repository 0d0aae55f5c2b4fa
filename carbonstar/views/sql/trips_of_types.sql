SELECT id_emission, kind, id_personnel, date_id, kg::DOUBLE AS kg
FROM trips JOIN missions USING (id_emission)
WHERE mission_type = 'Vocational Training'
