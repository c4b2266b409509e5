-- The violations of each declared rule in the managed accounts and postings.
WITH cells AS (
    SELECT 'accounts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM managed_accounts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'postings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM managed_postings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), copied AS (
    SELECT 'accounts' AS table_name, column_name, column_type FROM (DESCRIBE managed_accounts)
    UNION ALL SELECT 'postings', column_name, column_type FROM (DESCRIBE managed_postings)
), declared AS (
    SELECT lower(tablename) AS table_name, columnname AS column_name, source_type, type_size, is_nullable
    FROM catalog_columns WHERE databasename = 'Ledger' AND tablename IN ('Accounts', 'Postings')
    QUALIFY row_number() OVER (PARTITION BY tablename, columnname ORDER BY column_no) = 1
), rules AS (
    SELECT *, 'not_null' AS rule_name FROM declared JOIN copied USING (table_name, column_name) WHERE NOT is_nullable
    UNION ALL
    SELECT *, 'length' FROM declared JOIN copied USING (table_name, column_name)
    WHERE source_type IN ('CHAR', 'VARCHAR') AND type_size IS NOT NULL AND column_type = 'VARCHAR'
)
SELECT table_name, column_name, rule_name,
       count(cells.column_name) FILTER (if(rule_name = 'length', length(cell) > type_size, cell IS NULL)) AS violations,
       count(cells.column_name) AS checked_rows
FROM rules LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
UNION ALL
SELECT 'accounts', 'account_id', 'unique', count(*) FILTER (copies > 1), count(*)
FROM (SELECT count(account_id) OVER (PARTITION BY account_id) AS copies FROM managed_accounts)
