-- Per text column, the values that delimited text would corrupt.
WITH cells AS (
    SELECT 'postings' AS table_name, column_name, cell
    FROM postings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (currency, channel, memo))
    UNION ALL SELECT 'accounts', column_name, cell
    FROM accounts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (holder_name, address, product_code, segment))
    UNION ALL SELECT 'case_files', column_name, cell
    FROM case_files UNPIVOT INCLUDE NULLS (cell FOR column_name IN (title, body))
), text_columns AS (
    SELECT 'postings' AS table_name, unnest(['currency', 'channel', 'memo']) AS column_name
    UNION ALL SELECT 'accounts', unnest(['holder_name', 'address', 'product_code', 'segment'])
    UNION ALL SELECT 'case_files', unnest(['title', 'body'])
)
SELECT table_name, column_name, count(cells.column_name) - count(cell) AS null_values,
       count(*) FILTER (contains(cell, ',')) AS comma_values,
       count(*) FILTER (contains(cell, chr(1))) AS control_a_values,
       count(*) FILTER (regexp_matches(cell, '[\r\n]')) AS line_break_values,
       count(*) FILTER (cell IN ('null', '\N')) AS null_lookalikes,
       coalesce(sum(len(regexp_extract_all(cell, '\r\n|\r|\n'))), 0)::BIGINT AS extra_lines
FROM text_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
