-- The lake column list of every source table.
WITH typed AS (
    SELECT *, CASE
        WHEN source_type IN ('SMALLINT', 'INTEGER') THEN 'int'
        WHEN source_type IN ('BIGINT', 'DOUBLE', 'BOOLEAN', 'DATE') THEN lower(source_type)
        WHEN source_type = 'REAL' THEN 'float'
        WHEN source_type IN ('CHAR', 'VARCHAR', 'CLOB') THEN 'string'
        WHEN source_type IN ('TIME', 'TIMESTAMP') THEN 'timestamp_ntz'
        WHEN source_type = 'BLOB' THEN 'binary'
        WHEN source_type = 'DECIMAL' AND type_size BETWEEN 1 AND 38 AND coalesce(type_scale, 0) BETWEEN 0 AND type_size
            THEN 'decimal(' || type_size || ',' || coalesce(type_scale, 0) || ')'
        END AS lake_type
    FROM catalog_columns
)
SELECT databasename, tablename,
       string_agg('`' || replace(columnname, '`', '``') || '` ' || coalesce(lake_type, 'string'), ', '
                  ORDER BY column_no) AS column_list,
       count(*) AS column_count, count(*) - count(lake_type) AS text_casts
FROM typed GROUP BY ALL
