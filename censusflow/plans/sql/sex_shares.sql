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
), latest AS (
    SELECT * FROM obs
    QUALIFY dense_rank() OVER (PARTITION BY country, city, city_type ORDER BY year DESC NULLS LAST) = 1
), per_sex AS (
    SELECT country, sex, CAST(trunc(sum(value)) AS BIGINT) AS inhabitants
    FROM latest GROUP BY country, sex HAVING sum(value) IS NOT NULL
), piv AS (
    SELECT country,
           CAST(sum(CASE WHEN sex = 'Male' THEN inhabitants ELSE 0 END) AS BIGINT) AS male,
           CAST(sum(CASE WHEN sex = 'Female' THEN inhabitants ELSE 0 END) AS BIGINT) AS female
    FROM per_sex GROUP BY country
)
SELECT country,
       round((CAST(male AS DOUBLE) / NULLIF(CAST(male + female AS DOUBLE), 0))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS male,
       round((CAST(female AS DOUBLE) / NULLIF(CAST(male + female AS DOUBLE), 0))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS female
FROM piv ORDER BY country
