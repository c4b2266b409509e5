-- All base tables but the system tables.
SELECT DISTINCT rtrim(databasename, ' ') AS database_name, rtrim(tablename, ' ') AS table_name
FROM catalog_tables
WHERE tablekind = 'T'
  AND table_name NOT IN ('AlertRequest', 'MonitorRequest', 'Dyn_LockLog_xsd', 'Shredded_LockTbl', 'Shredded_TransTbl')
