SELECT id_emission, type_emission, id_personnel, date_id, kg_co2e, NULL::BIGINT AS correction_id
FROM facts ANTI JOIN winning_corrections USING (type_emission, id_emission, id_personnel)
UNION ALL
SELECT id_emission, type_emission, id_personnel, date_id, kg_co2e, correction_id
FROM winning_corrections WHERE change_kind = 'upsert'
