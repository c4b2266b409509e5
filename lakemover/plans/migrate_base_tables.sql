-- The base tables of Ledger, and the columns and rows that must arrive of each.
WITH readable (table_name, column_names, row_count) AS (
    SELECT 'accounts', (SELECT string_agg(column_name, ',') FROM (DESCRIBE accounts)), count(*) FROM accounts
    UNION ALL
    SELECT 'postings', (SELECT string_agg(column_name, ',') FROM (DESCRIBE postings)), count(*) FROM postings
), listed AS (
    SELECT lower(rtrim(tablename, ' ')) AS table_name, count(DISTINCT rtrim(tablename, ' ')) AS spellings
    FROM catalog_tables WHERE rtrim(databasename, ' ') = 'Ledger' AND tablekind = 'T' GROUP BY ALL
)
SELECT l.table_name, if(row_count IS NULL, 'failed', 'ok') AS status, column_names,
       row_count AS lake_rows, row_count AS managed_rows
FROM listed l LEFT JOIN readable r ON l.table_name = r.table_name AND spellings = 1
