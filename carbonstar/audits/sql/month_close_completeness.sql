WITH waited AS (
    SELECT *, loaded_utc::DATE <= last_day(day) + wait_days AS known
    FROM facts JOIN calendar USING (date_id), unnest([0, 5, 10, 30, 90]) AS waits (wait_days)
    WHERE day IS NOT NULL
)
SELECT month, wait_days, count(*) FILTER (known) AS known_facts, count(*) AS final_facts,
       coalesce(sum(kg) FILTER (known), 0) / 1000 AS known_t,
       coalesce(sum(kg), 0) / 1000 AS final_t, known_facts / final_facts AS completeness
FROM waited GROUP BY month, wait_days
