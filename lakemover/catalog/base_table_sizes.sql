-- The tables and sizes that a lane plan must hold; which lane each gets is open.
SELECT rtrim(databasename, ' ') AS database_name, rtrim(tablename, ' ') AS table_name,
       greatest(max(size_bytes), 0) AS size_bytes
FROM catalog_tables WHERE tablekind = 'T' GROUP BY ALL
