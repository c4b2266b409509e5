-- The row count of each table at the source and in the managed schema.
WITH source AS (
    SELECT 'accounts' AS table_name, count(*) AS source_rows FROM accounts
    UNION ALL SELECT 'postings', count(*) FROM postings
    UNION ALL SELECT 'case_files', count(*) FROM case_files
    UNION ALL SELECT 'nation', count(*) FROM nation
), target AS (
    SELECT 'accounts' AS table_name, count(*) AS target_rows FROM managed_accounts
    UNION ALL SELECT 'postings', count(*) FROM managed_postings
    UNION ALL SELECT 'nation', count(*) FROM nation
    UNION ALL SELECT 'region', count(*) FROM region
)
SELECT table_name, source_rows, target_rows,
       CASE WHEN target_rows IS NULL THEN 'missing' WHEN source_rows IS NULL THEN 'extra'
            WHEN source_rows = target_rows THEN 'match' ELSE 'mismatch' END AS status
FROM source FULL JOIN target USING (table_name)
