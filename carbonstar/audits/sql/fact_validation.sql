WITH checked AS (
    SELECT id_emission, type_emission, id_personnel, date_id, kg_co2e, [
        if(kg IS NULL, 'bad_amount', NULL),
        if(date_id IN (SELECT date_id FROM calendar WHERE day IS NOT NULL), NULL, 'no_day'),
        if(id_personnel IN (SELECT id_personnel FROM staff), NULL, 'no_employee'),
        CASE kind
            WHEN 'mission'
                THEN if(id_emission IN (SELECT id_emission FROM missions), NULL, 'no_source')
            WHEN 'materiel_informatique'
                THEN if(id_emission IN (SELECT id_emission FROM equipment), NULL, 'no_source')
            ELSE 'unknown_kind'
        END
    ] AS checks
    FROM facts
)
SELECT * EXCLUDE (checks), [fault FOR fault IN checks IF fault IS NOT NULL] AS faults
FROM checked WHERE len(faults) > 0
