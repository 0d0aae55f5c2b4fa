WITH opening AS (
    SELECT id_emission, type_emission, id_personnel, date_id, kg_co2e FROM dim_emission_fact
), delivered AS (
    FROM opening
    UNION ALL (
        SELECT id_emission, type_emission, id_personnel, date_id, kg_co2e
        FROM delivered_lines WHERE status = 'ok'
        EXCEPT FROM opening
    )
), corrected AS (
    FROM delivered ANTI JOIN winning_corrections USING (type_emission, id_emission, id_personnel)
    UNION ALL
    SELECT id_emission, type_emission, id_personnel, date_id, kg_co2e
    FROM winning_corrections WHERE change_kind = 'upsert'
), published AS (
    FROM corrected
    WHERE kg_co2e IN (SELECT kg_co2e FROM amounts WHERE kg IS NOT NULL)
      AND date_id IN (SELECT date_id FROM calendar WHERE day IS NOT NULL)
      AND id_personnel IN (SELECT id_personnel FROM staff)
      AND CASE type_emission
              WHEN 'mission' THEN id_emission IN (SELECT id_emission FROM missions)
              WHEN 'materiel_informatique' THEN id_emission IN (SELECT id_emission FROM equipment)
          END
), staged AS (
    SELECT 'opening' AS stage, * FROM opening
    UNION ALL SELECT 'delivered', * FROM delivered
    UNION ALL SELECT 'corrected', * FROM corrected
    UNION ALL SELECT 'published', * FROM published
)
SELECT stage, office, year, count(*) AS facts, coalesce(sum(kg), 0) / 1000 AS total_t
FROM staged LEFT JOIN amounts USING (kg_co2e)
LEFT JOIN staff USING (id_personnel) LEFT JOIN calendar USING (date_id)
GROUP BY ALL
