SELECT day, month, count(*) AS facts FROM facts JOIN calendar USING (date_id) GROUP BY ALL
