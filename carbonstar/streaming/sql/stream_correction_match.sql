SELECT correction_id, change_kind, loaded_at, issued_at, facts.kg::DOUBLE AS old_kg,
       if(change_kind = 'upsert', corrections.kg, NULL)::DOUBLE AS new_kg
FROM facts JOIN corrections USING (type_emission, id_emission, id_personnel)
WHERE issued_at BETWEEN loaded_at AND loaded_at + INTERVAL 720 HOURS
