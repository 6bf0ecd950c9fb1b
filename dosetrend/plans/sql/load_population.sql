SELECT state, CAST(substr(name, 5, 4) AS INTEGER) AS year, CAST(population AS BIGINT) AS population
FROM (FROM state_population UNPIVOT INCLUDE NULLS (population FOR name IN (COLUMNS('^pop_[0-9]{4}$'))))
