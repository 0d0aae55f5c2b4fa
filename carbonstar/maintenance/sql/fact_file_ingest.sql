SELECT file_name, line_no, status, id_emission, type_emission, id_personnel, date_id,
       kg::DOUBLE AS kg
FROM delivered_lines LEFT JOIN amounts USING (kg_co2e)
