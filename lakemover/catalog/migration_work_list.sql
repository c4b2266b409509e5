-- The decision on every source object, for each owner of its database.
WITH objects AS (
    SELECT rtrim(databasename, ' ') AS database_name, rtrim(tablename, ' ') AS table_name,
           count(*) FILTER (tablekind = 'T') > 0 AS is_table, max(size_bytes) AS size_bytes
    FROM catalog_tables GROUP BY ALL
), owners AS (
    SELECT DISTINCT rtrim(databasename, ' ') AS database_name, rtrim(ownername, ' ') AS owner_name
    FROM catalog_databases WHERE ownername IS NOT NULL
)
SELECT owner_name, database_name, table_name,
       CASE WHEN NOT is_table THEN 'not_base_table'
            WHEN table_name IN
                ('AlertRequest', 'MonitorRequest', 'Dyn_LockLog_xsd', 'Shredded_LockTbl', 'Shredded_TransTbl')
                THEN 'excluded'
            WHEN owner_name IS NULL THEN 'no_owner'
            ELSE 'migrate' END AS decision,
       size_bytes
FROM objects LEFT JOIN owners USING (database_name)
