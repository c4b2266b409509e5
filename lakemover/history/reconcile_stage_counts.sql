-- The loads whose last successful managed attempt disagrees with their last successful lake attempt.
WITH latest AS (
    FROM load_history WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, database_name, table_name, stage ORDER BY started_at DESC, attempt_id DESC) = 1
)
SELECT run_id, database_name, table_name, l.row_count AS lake_rows, m.row_count AS managed_rows,
       CASE WHEN m.attempt_id IS NULL THEN 'not_promoted'
            WHEN lake_rows IS NULL OR managed_rows IS NULL THEN 'uncounted'
            WHEN managed_rows > lake_rows THEN 'rows_gained'
            WHEN managed_rows < lake_rows THEN 'rows_lost' END AS finding
FROM (FROM latest WHERE stage = 'lake') l
LEFT JOIN (FROM latest WHERE stage = 'managed') m USING (run_id, database_name, table_name)
WHERE finding IS NOT NULL
