WITH windowed AS (
    SELECT loaded_utc::DATE - unnest(range(7))::INT AS window_start, kg IS NULL AS unpriced,
           (id_personnel IN (SELECT id_personnel FROM staff)) IS NOT TRUE AS stranger
    FROM facts
)
SELECT window_start, count(*) AS facts, count(*) FILTER (unpriced) AS bad_amounts,
       count(*) FILTER (stranger) AS unknown_employees,
       20 * count(*) FILTER (unpriced OR stranger) > count(*) AS alert
FROM windowed GROUP BY window_start
