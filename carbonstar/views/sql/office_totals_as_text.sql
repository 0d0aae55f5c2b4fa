SELECT office, kg / 1000 AS total_t,
       format('{:,.2f} t CO₂e', if(abs(kg) % 20 = 5, kg - kg % 20, round(kg, -1)) / 1000) AS text
FROM (SELECT office, sum(kg) AS kg FROM facts JOIN staff USING (id_personnel) GROUP BY office)
