-- The columns and rows that must arrive of each trade table.
WITH sources (table_name, column_names, row_count) AS (
    SELECT 'region', (SELECT string_agg(column_name, ',') FROM (DESCRIBE region)), count(*) FROM region
    UNION ALL
    SELECT 'nation', (SELECT string_agg(column_name, ',') FROM (DESCRIBE nation)), count(*) FROM nation
    UNION ALL
    SELECT 'customer', (SELECT string_agg(column_name, ',') FROM (DESCRIBE customer)), count(*) FROM customer
    UNION ALL
    SELECT 'supplier', (SELECT string_agg(column_name, ',') FROM (DESCRIBE supplier)), count(*) FROM supplier
    UNION ALL
    SELECT 'part', (SELECT string_agg(column_name, ',') FROM (DESCRIBE part)), count(*) FROM part
    UNION ALL
    SELECT 'orders', (SELECT string_agg(column_name, ',') FROM (DESCRIBE orders)), count(*) FROM orders
    UNION ALL
    SELECT 'lineitem', (SELECT string_agg(column_name, ',') FROM (DESCRIBE lineitem)), count(*) FROM lineitem
    UNION ALL
    SELECT 'events', (SELECT string_agg(column_name, ',') FROM (DESCRIBE events)), count(*) FROM events
    UNION ALL
    SELECT 'documents', (SELECT string_agg(column_name, ',') FROM (DESCRIBE documents)), count(*) FROM documents
    UNION ALL
    SELECT 'embeddings', (SELECT string_agg(column_name, ',') FROM (DESCRIBE embeddings)), count(*) FROM embeddings
)
SELECT table_name, column_names, row_count AS lake_rows, row_count AS managed_rows FROM sources
