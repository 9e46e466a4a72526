WITH lines AS (
    SELECT source_url, line_no, line,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM census_files
), layout AS (
    SELECT source_url,
           max(CASE WHEN line_no = 1 THEN fields END) AS header,
           min(CASE WHEN fields[1] = 'footnoteSeqID' THEN line_no END) AS trailer_start
    FROM lines GROUP BY source_url
), layout2 AS (
    SELECT l.source_url, coalesce(l.header, []::VARCHAR[]) AS header, l.trailer_start,
           list_filter(['Country or Area', 'Year', 'Area', 'Sex', 'City', 'City type', 'Record Type', 'Reliability', 'Source Year', 'Value', 'Value Footnotes'], lambda h: NOT list_contains(coalesce(l.header, []::VARCHAR[]), h)) AS missing_columns,
           list_filter(coalesce(l.header, []::VARCHAR[]), lambda h: NOT list_contains(['Country or Area', 'Year', 'Area', 'Sex', 'City', 'City type', 'Record Type', 'Reliability', 'Source Year', 'Value', 'Value Footnotes'], h)) AS extra_columns
    FROM layout l
), data AS (
    SELECT d.source_url, d.line_no, d.fields, y.header, y.missing_columns, y.extra_columns
    FROM lines d JOIN layout2 y USING (source_url)
    WHERE d.line_no > 1 AND d.line <> ''
      AND (y.trailer_start IS NULL OR d.line_no < y.trailer_start)
)
SELECT source_url, line_no,
       nullif(fields[list_position(header, 'Country or Area')], '') AS country,
       TRY_CAST(nullif(fields[list_position(header, 'Year')], '') AS INTEGER) AS year,
       nullif(fields[list_position(header, 'Area')], '') AS area,
       nullif(fields[list_position(header, 'Sex')], '') AS sex,
       nullif(fields[list_position(header, 'City')], '') AS city,
       nullif(fields[list_position(header, 'City type')], '') AS city_type,
       nullif(fields[list_position(header, 'Record Type')], '') AS record_type,
       nullif(fields[list_position(header, 'Reliability')], '') AS reliability,
       TRY_CAST(nullif(fields[list_position(header, 'Source Year')], '') AS INTEGER) AS source_year,
       TRY_CAST(nullif(fields[list_position(header, 'Value')], '') AS DECIMAL(20,4)) AS value,
       nullif(fields[list_position(header, 'Value Footnotes')], '') AS footnotes
FROM data
WHERE len(missing_columns) = 0 AND nullif(fields[list_position(header, 'Value')], '') IS NOT NULL
