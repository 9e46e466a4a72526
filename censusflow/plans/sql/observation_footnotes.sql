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
, listed AS (
    SELECT country, city, city_type, sex, year, trim(part) AS part
    FROM obs, unnest(string_split(footnotes, ',')) AS t(part)
    WHERE footnotes IS NOT NULL AND trim(footnotes) <> ''
)
SELECT l.country, l.city, l.city_type, l.sex, l.year, TRY_CAST(l.part AS BIGINT) AS footnote_id, f.footnote
FROM listed l
LEFT JOIN value_footnotes f ON f.footnote_id = TRY_CAST(l.part AS BIGINT)
WHERE l.part <> ''
