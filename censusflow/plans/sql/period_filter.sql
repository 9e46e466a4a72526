WITH kept AS (
    SELECT DISTINCT country, year, area, sex, city, city_type, record_type, reliability,
           source_year, value, footnotes
    FROM city_population_sex
    WHERE value IS NOT NULL AND value <> ''
), obs AS (
    SELECT country, TRY_CAST(year AS INTEGER) AS year, area, sex, city, city_type, record_type,
           reliability, TRY_CAST(source_year AS INTEGER) AS source_year,
           TRY_CAST(value AS DECIMAL(20,4)) AS value, footnotes
    FROM kept
)
SELECT country, city, city_type, sex, year, source_year, value
FROM obs WHERE year BETWEEN 2010 AND 2017
