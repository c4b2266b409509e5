-- The tables whose attempts, in order, do not end in a successful lake load and then a successful promotion.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY database_name, table_name ORDER BY started_at, attempt_id) AS no
    FROM (SELECT DISTINCT * FROM load_history WHERE stage IN ('lake', 'managed'))
)
SELECT database_name, table_name,
       CASE WHEN arg_max(status, no) FILTER (stage = 'lake') IS DISTINCT FROM 'ok' THEN 'lake'
            WHEN arg_max(stage, no) = 'lake' OR arg_max(status, no) <> 'ok' THEN 'managed' END AS resume_at,
       arg_max(attempt_id, no) AS last_attempt_id, arg_max(status, no) AS last_status,
       arg_max_null(error_text, no) AS last_error,
       max(no) - coalesce(max(no) FILTER (status = 'ok'), 0) AS unsuccessful_streak
FROM attempts GROUP BY database_name, table_name HAVING resume_at IS NOT NULL
