SELECT f.id_emission, kind, id_personnel, day AS emission_date, month, office, job,
       floor((day - birth_date) / 365.25)::INT AS age,
       coalesce(mission_type, equipment_type) AS category, destination, kg::DOUBLE AS kg
FROM facts AS f LEFT JOIN staff USING (id_personnel) LEFT JOIN calendar USING (date_id)
LEFT JOIN missions AS m ON m.id_emission = if(kind = 'mission', f.id_emission, NULL)
LEFT JOIN equipment AS e ON e.id_emission = if(kind = 'materiel_informatique', f.id_emission, NULL)
