-- The lake name of every table of both sources, and who else claims it.
WITH listed (source_name, database_name, table_name) AS (
    SELECT 'main', rtrim(databasename, ' '), rtrim(tablename, ' ') FROM catalog_tables WHERE tablekind = 'T'
    UNION SELECT 'appliance', rtrim(databasename, ' '), rtrim(tablename, ' ') FROM appliance_tables
), mapped AS (
    SELECT *, lower(regexp_replace(database_name, '\W', '_', 'g')) AS lake_database,
           lower(regexp_replace(table_name, '\W', '_', 'g')) AS lake_table
    FROM listed
)
SELECT *, count(*) OVER (PARTITION BY lake_database, lake_table) AS claimants,
       count(DISTINCT (source_name, database_name)) OVER (PARTITION BY lake_database) > 1 AS shared_database
FROM mapped
