SELECT kind, sum(kg)::DOUBLE AS total_kg, sum(kg) / 1000 AS total_t FROM facts GROUP BY kind
