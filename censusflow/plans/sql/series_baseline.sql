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
), per AS (
    SELECT * FROM obs WHERE year BETWEEN 2010 AND 2017 AND value IS NOT NULL
), base AS (
    SELECT country, city, city_type, sex, year,
           first_value(value) OVER (PARTITION BY country, city, city_type, sex
                                    ORDER BY year, source_year NULLS FIRST, value NULLS FIRST) AS from_value,
           first_value(value) OVER (PARTITION BY country, city, city_type, sex, year
                                    ORDER BY source_year DESC NULLS LAST, value DESC NULLS LAST) AS to_value
    FROM per
)
SELECT country, city, city_type, sex, year, from_value, to_value FROM base
