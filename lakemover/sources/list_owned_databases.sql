-- The databases that MIGRATOR owns directly.
SELECT DISTINCT rtrim(databasename, ' ') AS database_name
FROM catalog_databases WHERE rtrim(ownername, ' ') = 'MIGRATOR'
