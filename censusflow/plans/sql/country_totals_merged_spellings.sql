WITH raw AS (
    SELECT country, year, area, sex, city, city_type, record_type, reliability, source_year, value, footnotes
    FROM city_population
    WHERE value IS NOT NULL AND value <> ''
), counts AS (
    SELECT country, city AS spelling, count(*) AS rows FROM raw WHERE city IS NOT NULL GROUP BY country, city
), chosen AS (
    SELECT *,
           first_value(spelling) OVER (PARTITION BY country, lower(nfc_normalize(rtrim(spelling, ' ')))
                                       ORDER BY rows DESC, spelling ASC) AS canonical
    FROM counts
), kept AS (
    SELECT DISTINCT r.country, r.year, r.area, r.sex, coalesce(c.canonical, r.city) AS city, r.city_type,
           r.record_type, r.reliability, r.source_year, r.value, r.footnotes
    FROM raw r LEFT JOIN chosen c ON c.country = r.country AND c.spelling = r.city
), obs AS (
    SELECT country, TRY_CAST(year AS INTEGER) AS year, city, city_type, TRY_CAST(value AS DECIMAL(20,4)) AS value
    FROM kept
), latest AS (
    SELECT * FROM obs
    QUALIFY dense_rank() OVER (PARTITION BY country, city, city_type ORDER BY year DESC NULLS LAST) = 1
)
SELECT country, CAST(trunc(sum(value)) AS BIGINT) AS inhabitants
FROM latest GROUP BY country
HAVING sum(value) IS NOT NULL
ORDER BY country
