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
    SELECT country, city, city_type, sex,
           first_value(value) OVER (PARTITION BY country, city, city_type, sex
                                    ORDER BY year, source_year NULLS FIRST, value NULLS FIRST) AS from_value,
           first_value(value) OVER (PARTITION BY country, city, city_type, sex, year
                                    ORDER BY source_year DESC NULLS LAST, value DESC NULLS LAST) AS to_value
    FROM per
), sums AS (
    SELECT country, sex, CAST(trunc(sum(from_value)) AS BIGINT) AS from_total,
           sum(CAST(trunc(to_value) AS BIGINT)) AS to_total
    FROM base GROUP BY country, sex
), piv AS (
    SELECT country,
           sum(CASE WHEN sex = 'Male' THEN from_total ELSE 0 END) AS from_male,
           sum(CASE WHEN sex = 'Female' THEN from_total ELSE 0 END) AS from_female,
           sum(CASE WHEN sex = 'Male' THEN to_total ELSE 0 END) AS to_male,
           sum(CASE WHEN sex = 'Female' THEN to_total ELSE 0 END) AS to_female
    FROM sums GROUP BY country
), ratios AS (
    SELECT country,
           CAST(to_male + to_female AS DOUBLE) / NULLIF(CAST(from_male + from_female AS DOUBLE), 0) AS dynamics,
           CAST(to_male AS DOUBLE) / NULLIF(CAST(from_male AS DOUBLE), 0) AS dynamics_male,
           CAST(to_female AS DOUBLE) / NULLIF(CAST(from_female AS DOUBLE), 0) AS dynamics_female
    FROM piv
)
SELECT country,
       round(((dynamics - 1) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS percents_both,
       round(((dynamics_male - 1) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS percents_male,
       round(((dynamics_female - 1) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS percents_female
FROM (SELECT * FROM ratios WHERE dynamics IS NOT NULL ORDER BY dynamics ASC NULLS FIRST, country ASC NULLS FIRST LIMIT 5) ranked
WHERE dynamics <= 1
ORDER BY dynamics ASC NULLS FIRST, country ASC NULLS FIRST
