WITH used AS (
    SELECT *, form_name IN ('equipment_impact', 'mission_impact', 'top_mission_types') AS by_staff,
           form_name IN ('mission_impact', 'mean_traveller_age') AS by_type,
           form_name = 'top_mission_types' AS by_month
    FROM requests
)
SELECT request_id,
       CASE WHEN by_type THEN selected_types
            WHEN form_name = 'equipment_impact'
                THEN if(categories[1] IS NULL, [], [categories[1]]) END AS categories,
       if(by_staff, selected_jobs, NULL) AS jobs,
       if(by_staff, selected_offices, NULL) AS offices,
       if(by_month, date_trunc('month', start_date)::DATE, start_date) AS start_date,
       if(by_month, last_day(start_date), end_date) AS end_date,
       coalesce(by_staff AND len(jobs) > 0 AND len(named_jobs) = 0
           OR by_staff AND len(offices) > 0 AND len(named_offices) = 0
           OR by_type AND len(categories) > 0 AND len(named_types) = 0, false) AS widened
FROM used
