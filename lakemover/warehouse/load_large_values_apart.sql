-- The place, size and digest of every body and scan of the case files.
WITH contents AS (
    SELECT file_id, 'body' AS column_name, encode(body) AS content FROM case_files
    UNION ALL SELECT file_id, 'scan_image', scan_image FROM case_files
)
SELECT file_id, column_name, if(octet_length(content) > 65535, 'side', 'managed') AS stored_in,
       octet_length(content) AS byte_count, sha256(content) AS sha256
FROM contents WHERE content IS NOT NULL
