SELECT kind, coalesce(type_mission, type_materiel) AS category, office, year, count(*) AS facts,
       count(birth_date) AS with_birth_date, coalesce(sum(kg), 0) / 1000 AS total_t,
       sum(length(concat(ville_destination, commentaire)))::BIGINT AS text_chars
FROM facts LEFT JOIN staff USING (id_personnel) LEFT JOIN calendar USING (date_id)
LEFT JOIN (SELECT *, 'mission' AS mission_kind FROM dim_mission)
    ON id_emission = id_mission AND kind = mission_kind
LEFT JOIN (SELECT *, 'materiel_informatique' AS item_kind FROM dim_materiel)
    ON id_emission = id_materielinfo AND kind = item_kind
GROUP BY ALL
