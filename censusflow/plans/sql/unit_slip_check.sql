WITH named AS (
    SELECT *, nfc_normalize(lower(trim(city))) AS name FROM ingest_census_csv
    WHERE year IS NOT NULL AND value IS NOT NULL AND trim(city) <> '' AND value > 0 AND contains(file_name, '_both_')
), figures AS (
    SELECT DISTINCT country, name AS city, city_type, area, year, value FROM named
), medians AS (
    SELECT *, median(CAST(value AS DOUBLE)) OVER w AS series_median, count(*) OVER w AS n FROM figures
    WINDOW w AS (PARTITION BY country, city, city_type, area)
)
SELECT country, city, city_type, area, year, value, series_median, CAST(value AS DOUBLE) / series_median AS ratio
FROM medians WHERE n >= 3 AND (value >= 5 * series_median OR 5 * value <= series_median)
