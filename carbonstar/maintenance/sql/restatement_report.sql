WITH versions AS (
    SELECT false AS corrected, id_personnel, date_id, kg FROM facts
    UNION ALL
    SELECT true, id_personnel, date_id, kg
    FROM facts ANTI JOIN winning_corrections USING (type_emission, id_emission, id_personnel)
    UNION ALL
    SELECT true, id_personnel, date_id, kg FROM winning_corrections WHERE change_kind = 'upsert'
), compared AS (
    SELECT office, month,
           count(*) FILTER (NOT corrected) AS facts_before,
           count(*) FILTER (corrected) AS facts_after,
           coalesce(sum(kg) FILTER (NOT corrected), 0) AS kg_before,
           coalesce(sum(kg) FILTER (corrected), 0) AS kg_after
    FROM versions JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT office, month, facts_before, facts_after, kg_before / 1000 AS before_t,
       kg_after / 1000 AS after_t, (kg_after - kg_before) / 1000 AS change_t
FROM compared WHERE facts_before <> facts_after OR kg_before <> kg_after
