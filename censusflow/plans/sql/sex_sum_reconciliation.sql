WITH named AS (
    SELECT *, nfc_normalize(lower(trim(city))) AS name FROM ingest_census_csv
    WHERE year IS NOT NULL AND value IS NOT NULL AND trim(city) <> ''
), labelled AS (
    SELECT *, 'total' AS kind FROM named WHERE contains(file_name, '_both_')
    UNION ALL
    SELECT *, lower(sex) FROM named WHERE contains(file_name, '_fm_') AND sex IN ('Male', 'Female')
), newest AS (
    SELECT * FROM labelled
    QUALIFY row_number() OVER (PARTITION BY country, name, city_type, area, year, kind
                               ORDER BY source_year DESC NULLS LAST, value DESC) = 1
)
SELECT country, name AS city, city_type, area, year, max(value) FILTER (kind = 'total') AS total,
       max(value) FILTER (kind = 'male') AS male, max(value) FILTER (kind = 'female') AS female,
       male + female - total AS difference
FROM newest GROUP BY country, name, city_type, area, year
