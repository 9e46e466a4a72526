WITH named AS (
    SELECT *, nfc_normalize(lower(trim(city))) AS name FROM ingest_census_csv
    WHERE year IS NOT NULL AND value IS NOT NULL AND trim(city) <> '' AND contains(file_name, '_both_')
), readings AS (
    SELECT country, name, city_type, area, year, CAST(value AS DOUBLE) AS value FROM named
    QUALIFY row_number() OVER (PARTITION BY country, name, city_type, area, year
                               ORDER BY source_year DESC NULLS LAST, value DESC) = 1
), years AS (
    SELECT unnest(range(min(year), max(year) + 1)) AS in_year FROM readings
), figures AS (
    SELECT r.country, r.city_type, r.area, y.in_year, r.year,
           CASE WHEN y.in_year = r.year THEN r.value
                ELSE r.value + (r.next_value - r.value) * (y.in_year - r.year) / (r.next_year - r.year) END AS figure
    FROM (SELECT *, lead(year) OVER w AS next_year, lead(value) OVER w AS next_value FROM readings
          WINDOW w AS (PARTITION BY country, name, city_type, area ORDER BY year)) r
    JOIN years y ON y.in_year = r.year OR (y.in_year > r.year AND y.in_year < r.next_year)
)
SELECT country, city_type, area, CAST(in_year AS INTEGER) AS year, sum(figure) AS inhabitants,
       count(*) FILTER (in_year = year) AS cities_read, count(*) FILTER (in_year > year) AS cities_filled
FROM figures GROUP BY country, city_type, area, in_year
