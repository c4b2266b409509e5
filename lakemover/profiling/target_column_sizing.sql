-- Per text column, its sizes against the declared one.
WITH cells AS (
    SELECT 'postings' AS table_name, column_name, cell
    FROM postings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (currency, channel, memo))
    UNION ALL SELECT 'accounts', column_name, cell
    FROM accounts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (holder_name, address, product_code, segment))
    UNION ALL SELECT 'case_files', column_name, cell
    FROM case_files UNPIVOT INCLUDE NULLS (cell FOR column_name IN (title, body))
), text_columns AS (
    SELECT 'postings' AS table_name, unnest(['currency', 'channel', 'memo']) AS column_name
    UNION ALL SELECT 'accounts', unnest(['holder_name', 'address', 'product_code', 'segment'])
    UNION ALL SELECT 'case_files', unnest(['title', 'body'])
), declared AS (
    SELECT lower(tablename) AS table_name, columnname AS column_name, max(type_size) AS declared_size
    FROM catalog_columns
    WHERE (databasename, tablename) IN (('Ledger', 'Postings'), ('Ledger', 'Accounts'), ('Casework', 'Case_Files'))
    GROUP BY ALL
)
SELECT table_name, column_name, declared_size, coalesce(max(length(cell)), 0)::INTEGER AS max_chars,
       coalesce(max(strlen(cell)), 0)::INTEGER AS max_bytes, coalesce(sum(strlen(cell)), 0)::BIGINT AS total_bytes,
       if(declared_size IS NULL, NULL, count(*) FILTER (strlen(cell) > declared_size)) AS overflow_count
FROM text_columns LEFT JOIN declared USING (table_name, column_name) LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, declared_size
