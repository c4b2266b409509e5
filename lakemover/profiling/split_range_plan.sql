-- The postings in each of 16 key ranges of equal width.
WITH keys AS (
    SELECT 'posting_id' AS split_column, posting_id::HUGEINT AS id FROM postings
    UNION ALL SELECT 'account_id', account_id FROM postings
), spans AS (
    SELECT split_column, min(id) AS lo, max(id) AS hi, (hi - lo + 16) // 16 AS width FROM keys GROUP BY split_column
), ranges AS (
    SELECT split_column, no, lo + no * width AS low, least(hi, low + width - 1) AS high
    FROM spans, range(16) readers (no) WHERE low <= hi
)
SELECT r.split_column, no::INTEGER AS range_no, low::BIGINT AS lower_bound, high::BIGINT AS upper_bound,
       count(id) AS row_count
FROM ranges r LEFT JOIN keys k ON k.split_column = r.split_column AND id BETWEEN low AND high GROUP BY ALL
UNION ALL
SELECT split_column, -1, NULL, NULL, count(*) FROM keys WHERE id IS NULL GROUP BY split_column
