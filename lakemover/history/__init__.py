"""Reports and forecasts based on run history.

`history` has one row per load attempt for a table and stage: attempt_id, run_id, database_name,
table_name, stage, status and started_at; source_bytes, column_count and lob_columns, known before the load;
and row_count, elapsed_ms and error_text, known after it. Duplicate rows are allowed and counted once.
"""
