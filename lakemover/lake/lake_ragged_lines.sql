-- Per file, the lines with fewer or more fields than their table has columns.
WITH counted AS (
    SELECT folder, file_name, line_no, len(lake_columns)::INTEGER AS expected_fields,
           len(string_split(line, coalesce(nullif(field_delimiter, ''), chr(1)))) AS fields
    FROM lake_lines JOIN external_tables USING (folder)
)
SELECT folder, file_name, expected_fields, count(*) AS line_count,
       count(*) FILTER (fields < expected_fields) AS short_lines,
       count(*) FILTER (fields > expected_fields) AS long_lines,
       min(line_no) FILTER (fields <> expected_fields) AS first_bad_line
FROM counted GROUP BY ALL
