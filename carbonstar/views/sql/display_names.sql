SELECT office,
       CASE office WHEN 'LOSANGELES' THEN 'Los Angeles' WHEN 'PARIS' THEN 'Paris'
                   WHEN 'LONDON' THEN 'London' WHEN 'NEWYORK' THEN 'New York'
                   WHEN 'SHANGHAI' THEN 'Shanghai' WHEN 'BERLIN' THEN 'Berlin'
                   ELSE office END AS office_label,
       kind,
       CASE kind WHEN 'mission' THEN 'Missions' WHEN 'materiel_informatique' THEN 'Matériel' END
           AS kind_label,
       count(*) AS facts
FROM facts JOIN staff USING (id_personnel)
GROUP BY ALL
