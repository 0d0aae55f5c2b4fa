SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY sum(kg) DESC, office)::INT AS place,
       office, sum(kg) / 1000 AS total_t
FROM facts JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
JOIN report_requests ON form_name = 'office_ranking' AND day BETWEEN start_date AND end_date
WHERE CASE emission_type WHEN 'mission' THEN kind = 'mission'
                         WHEN 'materiel' THEN kind = 'materiel_informatique' ELSE true END
GROUP BY request_id, top_n, office
QUALIFY coalesce(top_n, 0) = 0 OR place <= top_n
