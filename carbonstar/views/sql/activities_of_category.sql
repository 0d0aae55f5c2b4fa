SELECT id_emission, mission_type AS category FROM missions
WHERE mission_type IN ('Vocational Training', 'Conference')
UNION ALL
SELECT id_emission, equipment_type FROM equipment WHERE equipment_type = 'PC fixe sans ecran'
