SELECT id_emission, kind, id_personnel, date_id, kg::DOUBLE AS kg FROM facts
