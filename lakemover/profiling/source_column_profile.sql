-- Nulls, distinct values and the most frequent value's rows for every column of postings and accounts.
WITH cells AS (
    SELECT 'postings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM postings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(risk_score = 0, 0, risk_score) AS risk_score) FROM accounts))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL SELECT 'postings', column_name, NULL, 0 FROM (DESCRIBE postings)
    UNION ALL SELECT 'accounts', column_name, NULL, 0 FROM (DESCRIBE accounts)
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, (sum(n) FILTER (cell IS NULL))::BIGINT AS null_count,
       count(cell) AS distinct_count, max(if(cell IS NULL, 0, n)) AS top_count, distinct_count = row_count AS is_key
FROM frequencies GROUP BY table_name, column_name
