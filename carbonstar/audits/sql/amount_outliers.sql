WITH joined AS (
    SELECT kind, id_emission, id_personnel, office, destination AS category,
           kg::DECIMAL(30, 6) AS kg
    FROM trips JOIN staff USING (id_personnel) JOIN missions USING (id_emission)
    UNION ALL
    SELECT kind, id_emission, id_personnel, NULL, equipment_type, kg
    FROM purchases JOIN equipment USING (id_emission)
), placed AS (
    SELECT *, count(*) OVER peers AS n, row_number() OVER (peers ORDER BY kg) AS place
    FROM joined WHERE kg IS NOT NULL
    WINDOW peers AS (PARTITION BY kind, office, category)
), fenced AS (
    SELECT *, max(kg) FILTER (place = ceil(n / 4)) OVER peers AS q1,
           max(kg) FILTER (place = ceil(3 * n / 4)) OVER peers AS q3
    FROM placed
    WINDOW peers AS (PARTITION BY kind, office, category)
)
SELECT kind, id_emission, id_personnel, office, category, kg::DOUBLE AS kg, q1::DOUBLE AS q1_kg,
       q3::DOUBLE AS q3_kg
FROM fenced
WHERE n >= 20 AND (fenced.kg < q1 - 3 * (q3 - q1) OR fenced.kg > q3 + 3 * (q3 - q1))
