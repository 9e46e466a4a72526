WITH published AS (
    SELECT *, struct_pack(v := value, r := reliability, f := footnotes) AS content FROM ingest_census_csv
    QUALIFY row_number() OVER (PARTITION BY country, year, area, sex, city, city_type, record_type, source_year
                               ORDER BY value DESC NULLS LAST, reliability DESC NULLS LAST, footnotes DESC NULLS LAST) = 1
), versions AS (
    SELECT * FROM published
    WINDOW w AS (PARTITION BY country, year, area, sex, city, city_type, record_type ORDER BY source_year NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
)
SELECT country, year, area, sex, city, city_type, record_type, value, reliability, footnotes, source_year AS valid_from,
       lead(source_year) OVER (PARTITION BY country, year, area, sex, city, city_type, record_type
                               ORDER BY source_year NULLS FIRST) AS valid_to
FROM versions
