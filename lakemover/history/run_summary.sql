-- Each run's times, and the tables and rows that it promoted.
WITH attempts AS (
    SELECT *, stage = 'managed' AND status = 'ok' AND row_number() OVER (
        PARTITION BY run_id, database_name, table_name, stage ORDER BY started_at DESC, attempt_id DESC) = 1 AS promotes
    FROM (SELECT DISTINCT * FROM load_history)
)
SELECT run_id, min(a.started_at) AS started_at,
       max(a.started_at + to_milliseconds(greatest(coalesce(elapsed_ms, 0), 0))) AS ended_at,
       (epoch_us(ended_at) - epoch_us(min(a.started_at))) // 1000000 AS duration_seconds,
       count(DISTINCT (database_name, table_name)) AS table_count,
       count(*) FILTER (status = 'failed') AS failed_attempts,
       count(*) FILTER (promotes) AS promoted_tables,
       coalesce(sum(row_count) FILTER (promotes), 0)::BIGINT AS promoted_rows,
       promoted_tables = table_count AS succeeded
FROM attempts a GROUP BY run_id
