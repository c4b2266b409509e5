-- The base tables of Ledger.
SELECT DISTINCT rtrim(databasename, ' ') AS database_name, rtrim(tablename, ' ') AS table_name
FROM catalog_tables WHERE tablekind = 'T' AND database_name = 'Ledger'
