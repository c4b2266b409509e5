-- Per source table, the columns that the legacy types would refuse, blur or turn into text.
WITH judged AS (
    SELECT *, coalesce(source_type, '') NOT IN ('SMALLINT', 'INTEGER', 'BIGINT', 'REAL', 'DOUBLE', 'DECIMAL', 'CHAR',
                                                'VARCHAR', 'CLOB', 'BOOLEAN', 'DATE', 'TIME', 'TIMESTAMP') AS is_blocked
    FROM catalog_columns
)
SELECT databasename, tablename, count(*) FILTER (is_blocked) AS blocked_columns,
       arg_min(columnname, column_no) FILTER (is_blocked) AS first_blocked,
       count(*) FILTER (source_type = 'DECIMAL' AND (type_size IS NULL OR type_size > 15)) AS lossy_columns,
       count(*) FILTER (source_type IN ('DATE', 'TIME', 'TIMESTAMP')) AS temporal_columns,
       CASE WHEN blocked_columns > 0 THEN 'fails' WHEN lossy_columns > 0 THEN 'loses_digits'
            WHEN temporal_columns > 0 THEN 'dates_as_text' ELSE 'safe' END AS verdict
FROM judged GROUP BY databasename, tablename
