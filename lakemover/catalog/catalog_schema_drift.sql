-- The columns in which a source table and its lake table differ.
WITH paired AS (
    SELECT DISTINCT c.databasename, c.tablename, lake_columns
    FROM catalog_columns c JOIN external_tables e
    ON e.schemaname = lower(c.databasename) || '_ext' AND e.tablename = lower(c.tablename)
), source AS (
    SELECT databasename, tablename, lower(columnname) AS column_name, column_no AS source_position,
           CASE WHEN source_type IN ('SMALLINT', 'INTEGER') THEN 'int'
                WHEN source_type IN ('BIGINT', 'BOOLEAN') THEN lower(source_type)
                WHEN source_type IN ('REAL', 'DOUBLE', 'DECIMAL') THEN 'double'
                WHEN source_type IN ('CHAR', 'VARCHAR', 'CLOB', 'DATE', 'TIME', 'TIMESTAMP') THEN 'string'
                ELSE 'unsupported' END AS expected_type
    FROM catalog_columns SEMI JOIN paired USING (databasename, tablename)
    QUALIFY row_number() OVER (PARTITION BY databasename, tablename, column_name ORDER BY column_no) = 1
), entries AS (
    SELECT databasename, tablename, lower(unnest(lake_columns).column_name) AS column_name,
           generate_subscripts(lake_columns, 1)::INTEGER AS lake_position, unnest(lake_columns).lake_type AS lake_type
    FROM paired
), lake AS (
    FROM entries WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY databasename, tablename, column_name ORDER BY lake_position) = 1
)
SELECT databasename, tablename, column_name,
       CASE WHEN lake_position IS NULL THEN 'added' WHEN source_position IS NULL THEN 'dropped'
            WHEN lake_type IS DISTINCT FROM expected_type THEN 'retyped'
            WHEN source_position <> lake_position THEN 'moved' END AS drift,
       source_position, lake_position, expected_type, lake_type
FROM source FULL JOIN lake USING (databasename, tablename, column_name)
WHERE drift IS NOT NULL
