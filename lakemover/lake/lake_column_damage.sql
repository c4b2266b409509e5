-- Per lake column, its fields by what they hold.
WITH lake_column AS (
    SELECT folder, tablename, coalesce(nullif(field_delimiter, ''), chr(1)) AS delimiter, len(lake_columns) AS width,
           generate_subscripts(lake_columns, 1)::INTEGER AS column_no,
           unnest(lake_columns).column_name AS column_name, unnest(lake_columns).lake_type AS lake_type
    FROM external_tables
), cells AS (
    SELECT folder, column_no, column_name, lake_type, line, string_split(line, delimiter)[column_no] AS field,
           CASE lake_type
               WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
               WHEN 'double' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
               WHEN 'boolean' THEN field IN ('true', 'false')
               ELSE true END AS is_valid
    FROM lake_column LEFT JOIN lake_lines USING (folder)
)
SELECT folder, column_no, column_name, lake_type,
       count(line) FILTER (field IS NULL) AS missing_count,
       count(line) FILTER (field = '\N') AS marker_count,
       count(line) FILTER (field = 'null') AS null_word_count,
       count(line) FILTER (field NOT IN ('\N', 'null') AND is_valid) AS valid_count,
       count(line) FILTER (field NOT IN ('\N', 'null') AND NOT is_valid) AS invalid_count
FROM cells GROUP BY ALL
