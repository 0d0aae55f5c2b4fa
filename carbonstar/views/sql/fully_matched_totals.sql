SELECT kind, count(*) AS facts, sum(kg) / 1000 AS total_t
FROM facts
WHERE date_id IN (SELECT date_id FROM calendar)
  AND id_personnel IN (SELECT id_personnel FROM staff)
  AND (kind = 'mission' AND id_emission IN (SELECT id_emission FROM missions)
       OR kind = 'materiel_informatique' AND id_emission IN (SELECT id_emission FROM equipment))
GROUP BY kind
