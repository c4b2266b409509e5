-- The appliance's entries for the upper-cased name banking, repeats included.
SELECT databasename AS database_name, tablename AS table_name
FROM appliance_tables WHERE databasename = upper('banking')
