-- Each column of the rows of accounts and postings that their delimited text can hold, with the legacy types.
WITH safe_accounts AS (
    SELECT * REPLACE (
        branch_no::INTEGER AS branch_no, balance::VARCHAR::DOUBLE AS balance, accrued::VARCHAR::DOUBLE AS accrued,
        risk_score::DOUBLE AS risk_score
    )
    FROM accounts
    WHERE len([text FOR text IN [holder_name, address, product_code, segment]
               IF regexp_matches(text, '[\x01\r\n]') OR text = '\N']) = 0
), safe_postings AS (
    SELECT * REPLACE (amount::VARCHAR::DOUBLE AS amount) FROM postings
    WHERE len([text FOR text IN [currency, channel, memo] IF regexp_matches(text, '[,\r\n]') OR text = '\N']) = 0
), measured AS (
    SELECT 'accounts' AS table_name, chr(1) AS field_delimiter, * FROM (
        UNPIVOT (SELECT {kind: typeof(any_value(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*)),
                         different: count(DISTINCT COLUMNS(*))} FROM safe_accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'postings', ',', * FROM (
        UNPIVOT (SELECT {kind: typeof(any_value(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*)),
                         different: count(DISTINCT COLUMNS(*))} FROM safe_postings) ON COLUMNS(*))
)
SELECT m.table_name, c.ordinal_position::INTEGER AS column_no, c.column_name,
       CASE WHEN value.kind = 'INTEGER' THEN 'int'
            WHEN value.kind IN ('BIGINT', 'DOUBLE', 'BOOLEAN') THEN lower(value.kind) ELSE 'string' END AS lake_type,
       field_delimiter, value.total AS row_count, value.total - value.filled AS null_count,
       value.different AS distinct_count
FROM measured m JOIN information_schema.columns c ON c.table_name = m.table_name AND c.column_name = m.name
