WITH laid_out AS (
    SELECT *, sum(kg) OVER () AS total, sum(kg) OVER (
        ORDER BY loaded_at, id_emission, type_emission, id_personnel, date_id, kg
        ROWS UNBOUNDED PRECEDING
    ) AS running
    FROM facts WHERE kg > 0
)
SELECT draw_no::INT AS draw_no, id_emission, type_emission, id_personnel, date_id, kg::DOUBLE AS kg
FROM generate_series(1, 200) AS draws (draw_no)
JOIN laid_out ON 400 * running >= (2 * draw_no - 1) * total
             AND 400 * (running - kg) < (2 * draw_no - 1) * total
