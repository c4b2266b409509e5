-- The successful lake loads whose row count is far from that of the table's load before.
WITH loads AS (
    SELECT *, lag(row_count) OVER (PARTITION BY database_name, table_name ORDER BY started_at, attempt_id)
        AS previous_rows
    FROM (SELECT DISTINCT * FROM load_history WHERE stage = 'lake' AND status = 'ok' AND row_count >= 0)
)
SELECT attempt_id, database_name, table_name, previous_rows, row_count,
       CASE WHEN row_count = 0 AND previous_rows > 0 THEN 'emptied'
            WHEN 2 * row_count::HUGEINT < previous_rows THEN 'shrank'
            WHEN 2 * row_count::HUGEINT > 3 * previous_rows::HUGEINT THEN 'jumped' END AS finding
FROM loads WHERE finding IS NOT NULL
