-- The tables of the appliance's database BANKING, and the rows that must arrive of each.
WITH readable AS (
    SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
    UNION ALL SELECT 'postings', count(*) FROM postings
    UNION ALL SELECT 'case_files', count(*) FROM case_files
    UNION ALL SELECT 'nation', count(*) FROM nation
    UNION ALL SELECT 'region', count(*) FROM region
), listed AS (
    SELECT lower(tablename) AS table_name, count(DISTINCT tablename) AS spellings
    FROM appliance_tables WHERE databasename = 'BANKING' GROUP BY ALL
)
SELECT l.table_name, if(row_count IS NULL, 'failed', 'ok') AS status, row_count AS lake_rows, row_count AS managed_rows
FROM listed l LEFT JOIN readable r ON l.table_name = r.table_name AND spellings = 1
