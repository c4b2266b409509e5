-- The files whose sorted lines equal those of an earlier-named file in their folder.
WITH files AS (
    SELECT folder, file_name, list(line ORDER BY line) AS lines FROM lake_lines GROUP BY ALL
)
SELECT folder, file_name, min(file_name) OVER (PARTITION BY folder, lines) AS duplicate_of, len(lines) AS line_count
FROM files QUALIFY file_name <> duplicate_of
