SELECT office, kind,
       count(*) FILTER (year = 2023) AS facts_2023,
       count(*) FILTER (year = 2024) AS facts_2024,
       coalesce(sum(kg) FILTER (year = 2023), 0) / 1000 AS total_2023_t,
       coalesce(sum(kg) FILTER (year = 2024), 0) / 1000 AS total_2024_t,
       if(facts_2023 = 0, total_2024_t, (facts_2024 - facts_2023) * total_2023_t / facts_2023)
           AS volume_effect_t,
       total_2024_t - total_2023_t - volume_effect_t AS intensity_effect_t
FROM trips_and_purchases JOIN listed_staff USING (id_personnel) JOIN calendar USING (date_id)
WHERE kg IS NOT NULL AND year IN (2023, 2024)
GROUP BY office, kind
