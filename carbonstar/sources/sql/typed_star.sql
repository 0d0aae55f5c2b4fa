-- The typed tables on which every definition is written.
WITH split_lines AS (
    SELECT *, if(regexp_full_match(unmarked, '("[^"]*"|[^";]*)(;("[^"]*"|[^";]*))*'),
                 [trim(f, '"')
                  FOR f IN regexp_extract_all(unmarked || ';', '("[^"]*"|[^";]*);', 1)],
                 NULL) AS fields
    FROM (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
               if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS unmarked
        FROM fact_csv_lines
    )
), headers AS (
    SELECT file_name, line_text AS header, [lower(f) FOR f IN fields] AS names,
           ['date_id', 'id_emission', 'id_personnel', 'kg_co2e', 'type_emission'] AS required,
           list_sort([n FOR n IN names IF list_contains(required, n)]) = required AS good_header
    FROM split_lines WHERE is_header
), delivered_lines AS (
    SELECT file_name, line_no,
           CASE WHEN good_header IS NOT TRUE THEN 'bad_header'
                WHEN len(fields) = len(names) THEN 'ok' ELSE 'malformed' END AS status,
           if(status = 'ok', [nullif(f, '') FOR f IN fields], NULL) AS cells,
           cells[list_position(names, 'id_emission')] AS id_emission,
           cells[list_position(names, 'type_emission')] AS type_emission,
           cells[list_position(names, 'id_personnel')] AS id_personnel,
           cells[list_position(names, 'date_id')] AS date_id,
           cells[list_position(names, 'kg_co2e')] AS kg_co2e
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_text <> header AND trim(line_text, ' ') <> ''
), amounts AS (
    SELECT kg_co2e, try_cast(trim(kg_co2e, ' ') AS DECIMAL(18, 6)) AS kg
    FROM (
        SELECT kg_co2e FROM dim_emission_fact
        UNION SELECT kg_co2e FROM fact_corrections
        UNION SELECT kg_co2e FROM delivered_lines
    )
    WHERE regexp_full_match(kg_co2e, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
), dates AS (
    SELECT raw, try_cast(left(ltrim(raw, ' '), 10) AS DATE) AS parsed
    FROM (SELECT date_emission AS raw FROM dim_date UNION SELECT dt_naiss FROM dim_personnel)
    WHERE regexp_matches(raw, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
      AND NOT regexp_matches(raw, '^ *0000')
), facts AS (
    SELECT *, type_emission AS kind, make_timestamp(epoch_us(loaded_at)) AS loaded_utc
    FROM dim_emission_fact LEFT JOIN amounts USING (kg_co2e)
), trips AS (
    SELECT * FROM facts WHERE kind = 'mission'
), purchases AS (
    SELECT * FROM facts WHERE kind = 'materiel_informatique'
), trips_and_purchases AS (
    SELECT * FROM facts WHERE kind IN ('mission', 'materiel_informatique')
), staff AS (
    SELECT id_personnel, office_localisation AS office, fonction_personnel AS job,
           parsed AS birth_date
    FROM dim_personnel LEFT JOIN dates ON dt_naiss = raw
), listed AS (
    SELECT ['LOSANGELES', 'PARIS', 'LONDON', 'NEWYORK', 'SHANGHAI', 'BERLIN'] AS all_offices,
           ['Business Executive', 'Data Engineer', 'Economist', 'HRD'] AS all_jobs,
           ['Vocational Training', 'Conference', 'Business Meeting', 'Development',
            'Team Meeting'] AS all_mission_types,
           ['PC fixe sans ecran', 'PC portable', 'Serveur', 'PC fixe tout-en-un',
            'Ecran'] AS all_equipment_types
), listed_staff AS (
    SELECT * FROM staff WHERE office IN (SELECT unnest(all_offices) FROM listed)
), missions AS (
    SELECT id_mission AS id_emission, type_mission AS mission_type, ville_destination AS destination
    FROM dim_mission
), equipment AS (
    SELECT id_materielinfo AS id_emission, type_materiel AS equipment_type FROM dim_materiel
), calendar AS (
    SELECT date_id, parsed AS day, strftime(parsed, '%Y-%m') AS month, year(parsed)::INT AS year
    FROM dim_date LEFT JOIN dates ON date_emission = raw
), corrections AS (
    SELECT DISTINCT * FROM fact_corrections LEFT JOIN amounts USING (kg_co2e)
    WHERE change_kind IN ('upsert', 'delete')
      AND type_emission IS NOT NULL AND id_emission IS NOT NULL AND id_personnel IS NOT NULL
), winning_corrections AS (
    SELECT * FROM corrections
    QUALIFY row_number() OVER (
        PARTITION BY type_emission, id_emission, id_personnel
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
), requests AS (
    SELECT *,
           list_sort(if(len(named_jobs) > 0, named_jobs, all_jobs)) AS selected_jobs,
           list_sort(if(len(named_offices) > 0, named_offices, all_offices)) AS selected_offices,
           list_sort(if(len(named_types) > 0, named_types, all_mission_types)) AS selected_types
    FROM (
        SELECT *,
               [v FOR v IN all_jobs IF list_contains(jobs, v)] AS named_jobs,
               [v FOR v IN all_offices IF list_contains([upper(o) FOR o IN offices], v)]
                   AS named_offices,
               [v FOR v IN all_mission_types IF list_contains(categories, v)] AS named_types
        FROM report_requests, listed
    )
)
