SELECT office, kind, month, count(*) AS facts, coalesce(sum(kg), 0) / 1000 AS total_t,
       count(DISTINCT year(loaded_utc))::INT AS increments, max(loaded_at) AS last_loaded_at
FROM facts JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
GROUP BY ALL
