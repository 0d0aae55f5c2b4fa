SELECT grouping(office, job, kind, month)::INT AS rolled_up, office, job, kind, month,
       count(*) AS facts, count(DISTINCT id_personnel) AS employees,
       coalesce(sum(kg), 0) / 1000 AS total_t
FROM facts JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
GROUP BY CUBE (office, job, kind, month)
HAVING count(*) > 0
