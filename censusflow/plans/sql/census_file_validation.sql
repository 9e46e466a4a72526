WITH lines AS (
    SELECT file_name, line_no, line,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM census_files
), layout AS (
    SELECT file_name,
           max(CASE WHEN line_no = 1 THEN fields END) AS header,
           min(CASE WHEN fields[1] = 'footnoteSeqID' THEN line_no END) AS trailer_start
    FROM lines GROUP BY file_name
), layout2 AS (
    SELECT l.file_name, coalesce(l.header, []::VARCHAR[]) AS header, l.trailer_start,
           list_filter(['Country or Area', 'Year', 'Area', 'Sex', 'City', 'City type', 'Record Type', 'Reliability', 'Source Year', 'Value', 'Value Footnotes'], lambda h: NOT list_contains(coalesce(l.header, []::VARCHAR[]), h)) AS missing_columns,
           list_filter(coalesce(l.header, []::VARCHAR[]), lambda h: NOT list_contains(['Country or Area', 'Year', 'Area', 'Sex', 'City', 'City type', 'Record Type', 'Reliability', 'Source Year', 'Value', 'Value Footnotes'], h)) AS extra_columns
    FROM layout l
), data AS (
    SELECT d.file_name, d.line_no, d.fields, y.header, y.missing_columns, y.extra_columns
    FROM lines d JOIN layout2 y USING (file_name)
    WHERE d.line_no > 1 AND d.line <> ''
      AND (y.trailer_start IS NULL OR d.line_no < y.trailer_start)
), counts AS (
    SELECT file_name, count(*) AS data_lines,
           count(*) FILTER (WHERE len(fields) < len(header)) AS short_lines,
           count(*) FILTER (WHERE len(missing_columns) = 0 AND nullif(fields[list_position(header, 'Value')], '') IS NOT NULL) AS kept_rows
    FROM data GROUP BY file_name
)
SELECT y.file_name, y.missing_columns, y.extra_columns,
       coalesce(c.data_lines, 0)::BIGINT AS data_lines,
       coalesce(c.short_lines, 0)::BIGINT AS short_lines,
       coalesce(c.kept_rows, 0)::BIGINT AS kept_rows
FROM layout2 y LEFT JOIN counts c USING (file_name)
