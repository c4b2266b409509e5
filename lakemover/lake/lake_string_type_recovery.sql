-- Per string column of the lake, how many of its values are dates, times and timestamps.
WITH lake_column AS (
    SELECT folder, tablename, coalesce(nullif(field_delimiter, ''), chr(1)) AS delimiter, len(lake_columns) AS width,
           generate_subscripts(lake_columns, 1)::INTEGER AS column_no,
           unnest(lake_columns).column_name AS column_name, unnest(lake_columns).lake_type AS lake_type
    FROM external_tables
), cells AS (
    SELECT folder, column_no, column_name, string_split(line, delimiter) AS fields,
           if(len(fields) = width AND fields[column_no] NOT IN ('', 'null', '\N'), fields[column_no], NULL) AS field,
           regexp_full_match(field[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field[:4] <> '0000'
               AND try_cast(field[:10] AS DATE) IS NOT NULL AS starts_with_day
    FROM lake_column LEFT JOIN lake_lines USING (folder) WHERE lake_type = 'string'
)
SELECT folder, column_no, column_name, count(field) AS value_count,
       count(*) FILTER (starts_with_day AND length(field) = 10) AS date_count,
       count(*) FILTER (regexp_full_match(field, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')) AS time_count,
       count(*) FILTER (starts_with_day AND regexp_full_match(
           field[11:], ' ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,9})?')) AS timestamp_count,
       CASE WHEN value_count = 0 THEN 'unknown'
            WHEN date_count >= 0.95 * value_count THEN 'date'
            WHEN time_count >= 0.95 * value_count THEN 'time'
            WHEN timestamp_count >= 0.95 * value_count THEN 'timestamp'
            ELSE 'string' END AS suggested_type
FROM cells GROUP BY folder, column_no, column_name
