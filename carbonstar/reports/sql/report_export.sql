WITH totals AS (
    SELECT kind_label, office, sum(kg) AS kg
    FROM facts JOIN staff USING (id_personnel) JOIN calendar USING (date_id)
    JOIN (VALUES ('Toutes', NULL), ('Missions', 'mission'), ('Matériel', 'materiel_informatique'))
        AS choices (kind_label, only_kind) ON only_kind IS NULL OR only_kind = kind
    WHERE year = 2024
    GROUP BY ALL
), rounded AS (
    -- A hundredth of a tonne is 10 kg. An exact half goes to the even hundredth.
    SELECT *, (if(abs(kg) % 20 = 5, kg - kg % 20, round(kg, -1)) * 0.001)::DECIMAL(30, 2) AS shown
    FROM totals
)
SELECT kind_label,
       row_number() OVER (PARTITION BY kind_label ORDER BY kg DESC, office)::INT AS place,
       CASE office WHEN 'LOSANGELES' THEN 'Los Angeles' WHEN 'PARIS' THEN 'Paris'
                   WHEN 'LONDON' THEN 'London' WHEN 'NEWYORK' THEN 'New York'
                   WHEN 'SHANGHAI' THEN 'Shanghai' WHEN 'BERLIN' THEN 'Berlin'
                   ELSE office END AS office_label,
       kg / 1000 AS total_t,
       format('{:,.2f} t CO₂e', shown::DOUBLE) AS total_text
FROM rounded
