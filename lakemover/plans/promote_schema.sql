-- The columns, rows and null cells that each table of cards_ext has when it is read as typed rows.
WITH lake_column AS (
    SELECT folder, coalesce(nullif(field_delimiter, ''), chr(1)) AS delimiter,
           generate_subscripts(lake_columns, 1)::INTEGER AS column_no, unnest(lake_columns).lake_type AS lake_type
    FROM external_tables WHERE schemaname = 'cards_ext'
), cells AS (
    SELECT folder, string_split(line, delimiter)[column_no] AS field,
           CASE lake_type
               WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
               WHEN 'double' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
               WHEN 'boolean' THEN field IN ('true', 'false')
               ELSE true END AS is_valid
    FROM lake_column JOIN lake_lines USING (folder)
)
SELECT tablename AS table_name, len(lake_columns)::INTEGER AS column_count,
       (SELECT count(*) FROM lake_lines l WHERE l.folder = e.folder) AS row_count,
       (SELECT count(*) FROM cells c WHERE c.folder = e.folder AND (field IS NULL OR field = '\N' OR NOT is_valid))
           AS null_cells
FROM external_tables e WHERE schemaname = 'cards_ext'
