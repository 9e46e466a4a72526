WITH kept AS (
    SELECT DISTINCT country, year, area, sex, city, city_type, record_type, reliability,
           source_year, value, footnotes
    FROM city_population
    WHERE value IS NOT NULL AND value <> ''
), obs AS (
    SELECT country, TRY_CAST(year AS INTEGER) AS year, area, sex, city, city_type, record_type,
           reliability, TRY_CAST(source_year AS INTEGER) AS source_year,
           TRY_CAST(value AS DECIMAL(20,4)) AS value, footnotes
    FROM kept
), latest AS (
    SELECT * FROM obs
    QUALIFY dense_rank() OVER (PARTITION BY country, city, city_type ORDER BY year DESC NULLS LAST) = 1
)
SELECT country, city, sum(value) AS total_value FROM latest GROUP BY country, city
