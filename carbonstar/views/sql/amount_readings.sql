SELECT kg_co2e, count(*) AS facts, any_value(kg)::DOUBLE AS kg FROM facts GROUP BY kg_co2e
