SELECT DISTINCT id_emission, type_emission, id_personnel, date_id, kg_co2e, kg::DOUBLE AS kg
FROM facts
