SELECT month, count(*) AS facts, sum(kg) / 1000 AS total_t
FROM facts JOIN calendar USING (date_id)
WHERE day IS NOT NULL
GROUP BY month
