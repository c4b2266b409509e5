-- The files, lines and bytes of every folder that is listed or holds lines.
SELECT folder, schemaname, tablename, count(DISTINCT file_name) AS file_count, count(line) AS row_count,
       coalesce(sum(strlen(line) + 1), 0)::BIGINT AS text_bytes,
       CASE WHEN tablename IS NULL THEN 'unclaimed' WHEN count(line) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM external_tables FULL JOIN lake_lines USING (folder)
GROUP BY folder, schemaname, tablename
