SELECT count(*) AS facts, sum(kg) / 1000 AS total_t FROM facts
