WITH moves AS (
    SELECT id_personnel AS mover, effective_date, office_localisation
    FROM personnel_changes WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_personnel, effective_date ORDER BY recorded_at DESC, change_id DESC
    ) = 1
), charged AS (
    SELECT year, kg, office AS filed, if(mover IS NULL, office, office_localisation) AS actual
    FROM (FROM facts JOIN staff USING (id_personnel) JOIN calendar USING (date_id))
    ASOF LEFT JOIN moves ON id_personnel = mover AND day >= effective_date
    WHERE day IS NOT NULL
)
SELECT year, office, coalesce(sum(filed_kg), 0) / 1000 AS filed_t,
       coalesce(sum(actual_kg), 0) / 1000 AS actual_t
FROM (
    SELECT year, filed AS office, kg AS filed_kg, NULL AS actual_kg FROM charged
    UNION ALL SELECT year, actual, NULL, kg FROM charged
)
GROUP BY ALL
