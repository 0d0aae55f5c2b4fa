WITH appended AS (
    SELECT file_name, line_no, kg, true AS is_new
    FROM delivered_lines AS d LEFT JOIN amounts USING (kg_co2e)
    WHERE status = 'ok' AND NOT EXISTS (
        FROM dim_emission_fact AS f
        WHERE [f.id_emission, f.type_emission, f.id_personnel, f.date_id, f.kg_co2e]
            IS NOT DISTINCT FROM
              [d.id_emission, d.type_emission, d.id_personnel, d.date_id, d.kg_co2e]
    )
    QUALIFY row_number() OVER (
        PARTITION BY id_emission, type_emission, id_personnel, date_id, kg_co2e
        ORDER BY file_name, line_no
    ) = 1
)
SELECT file_name, count(is_new) AS appended,
       count(*) FILTER (status = 'ok' AND is_new IS NULL) AS skipped,
       count(*) FILTER (status <> 'ok') AS rejected,
       coalesce(sum(kg), 0) / 1000 AS appended_t
FROM (SELECT DISTINCT file_name FROM fact_csv_lines)
LEFT JOIN delivered_lines USING (file_name)
LEFT JOIN appended USING (file_name, line_no)
GROUP BY file_name
