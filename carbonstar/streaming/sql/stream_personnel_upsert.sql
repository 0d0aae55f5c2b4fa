SELECT id_personnel, office, job, effective_date, change_id
FROM (
    SELECT id_personnel, office, job FROM staff
    UNION ALL BY NAME
    SELECT *, office_localisation AS office, fonction_personnel AS job
    FROM personnel_changes WHERE effective_date IS NOT NULL
)
WHERE id_personnel IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_personnel
    ORDER BY effective_date DESC, recorded_at DESC, change_id DESC, office, job
) = 1
