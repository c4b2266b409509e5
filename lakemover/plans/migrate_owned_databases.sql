-- The base tables of MIGRATOR's databases, and the rows that must arrive of each.
WITH readable AS (
    SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
    UNION ALL SELECT 'postings', count(*) FROM postings
    UNION ALL SELECT 'case_files', count(*) FROM case_files
    UNION ALL SELECT 'nation', count(*) FROM nation
    UNION ALL SELECT 'region', count(*) FROM region
), entries AS (
    SELECT DISTINCT rtrim(databasename, ' ') AS db, rtrim(tablename, ' ') AS name
    FROM catalog_tables WHERE tablekind = 'T'
), listed AS (
    SELECT lower(db) AS database_name, lower(name) AS table_name, count(*) AS spellings
    FROM entries
    WHERE db IN (SELECT rtrim(databasename, ' ') FROM catalog_databases WHERE rtrim(ownername, ' ') = 'MIGRATOR')
      AND name NOT IN ('AlertRequest', 'MonitorRequest', 'Dyn_LockLog_xsd', 'Shredded_LockTbl', 'Shredded_TransTbl')
    GROUP BY ALL
)
SELECT database_name, l.table_name, if(row_count IS NULL, 'failed', 'ok') AS status,
       row_count AS lake_rows, row_count AS managed_rows
FROM listed l LEFT JOIN readable r ON l.table_name = r.table_name AND spellings = 1
