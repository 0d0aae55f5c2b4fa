WITH joined AS (
    SELECT month, office, destination, job, id_personnel, kg
    FROM trips JOIN staff USING (id_personnel) JOIN missions USING (id_emission)
    JOIN calendar USING (date_id)
), by_job AS (
    SELECT *, count(DISTINCT id_personnel) OVER (PARTITION BY month, office, destination, job) < 5
        AS no_job
    FROM joined
), by_destination AS (
    SELECT *, no_job AND count(DISTINCT id_personnel) OVER (
        PARTITION BY no_job, month, office, destination) < 5 AS no_destination
    FROM by_job
), by_office AS (
    SELECT *, no_destination AND count(DISTINCT id_personnel) OVER (
        PARTITION BY no_destination, month, office) < 5 AS no_office
    FROM by_destination
), by_month AS (
    SELECT *, no_office AND count(DISTINCT id_personnel) OVER (PARTITION BY no_office, month) < 5
        AS no_month
    FROM by_office
)
SELECT no_job::INT + no_destination::INT + no_office::INT + no_month::INT AS hidden,
       if(no_month, NULL, month) AS month, if(no_office, NULL, office) AS office,
       if(no_destination, NULL, destination) AS destination, if(no_job, NULL, job) AS job,
       count(DISTINCT id_personnel) AS travellers, count(*) AS trips,
       coalesce(sum(kg), 0) / 1000 AS total_t
FROM by_month
GROUP BY 1, 2, 3, 4, 5
HAVING travellers >= 5
