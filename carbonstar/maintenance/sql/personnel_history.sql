WITH winners AS (
    SELECT id_personnel, effective_date, office_localisation AS office, fonction_personnel AS job
    FROM personnel_changes
    WHERE id_personnel IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_personnel, effective_date ORDER BY recorded_at DESC, change_id DESC
    ) = 1
), real_changes AS (
    SELECT * FROM winners
    QUALIFY [office, job] IS DISTINCT FROM
        lag([office, job]) OVER (PARTITION BY id_personnel ORDER BY effective_date)
)
SELECT id_personnel, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY id_personnel ORDER BY effective_date) - 1
           AS valid_to,
       office, job
FROM real_changes
