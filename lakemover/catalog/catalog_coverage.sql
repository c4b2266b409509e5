-- Each table of source and lake, by lower-cased names, and on which side it is.
WITH source AS (
    SELECT DISTINCT lower(rtrim(databasename, ' ')) AS database_name, lower(rtrim(tablename, ' ')) AS table_name
    FROM catalog_tables
    WHERE tablekind = 'T' AND rtrim(tablename, ' ') NOT IN
        ('AlertRequest', 'MonitorRequest', 'Dyn_LockLog_xsd', 'Shredded_LockTbl', 'Shredded_TransTbl')
), lake AS (
    SELECT DISTINCT lower(left(schemaname, -4)) AS database_name, lower(tablename) AS table_name
    FROM external_tables WHERE ends_with(schemaname, '_ext')
)
SELECT database_name, table_name,
       CASE WHEN source.table_name IS NULL THEN 'extra'
            WHEN lake.table_name IS NOT NULL THEN 'present'
            WHEN source.database_name IN (SELECT database_name FROM lake) THEN 'missing'
            ELSE 'not_started' END AS status
FROM source FULL JOIN lake USING (database_name, table_name)
