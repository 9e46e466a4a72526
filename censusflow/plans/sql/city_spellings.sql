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
)
, counts AS (
    SELECT country, city AS spelling, count(*) AS rows FROM obs WHERE city IS NOT NULL GROUP BY country, city
), chosen AS (
    SELECT *,
           first_value(spelling) OVER (PARTITION BY country, lower(nfc_normalize(rtrim(spelling, ' ')))
                                       ORDER BY rows DESC, spelling ASC) AS canonical,
           count(*) OVER (PARTITION BY country, lower(nfc_normalize(rtrim(spelling, ' ')))) AS spellings
    FROM counts
)
SELECT country, canonical AS city, spelling, rows FROM chosen WHERE spellings > 1
