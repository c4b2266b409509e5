-- Per decimal column, the digits of its values as they are written out.
WITH cells (table_name, column_name, written) AS (
    SELECT 'postings', 'amount', abs(amount)::VARCHAR FROM postings
    UNION ALL SELECT 'accounts', 'balance', abs(balance)::VARCHAR FROM accounts
    UNION ALL SELECT 'accounts', 'accrued', abs(accrued)::VARCHAR FROM accounts
    UNION ALL VALUES ('postings', 'amount', NULL), ('accounts', 'balance', NULL), ('accounts', 'accrued', NULL)
)
SELECT table_name, column_name, count(written) AS value_count,
       coalesce(max(length(ltrim(split_part(written, '.', 1), '0'))), 0)::INTEGER AS max_integer_digits,
       coalesce(max(length(rtrim(split_part(written, '.', 2), '0'))), 0)::INTEGER AS max_fraction_digits,
       count(*) FILTER (length(trim(replace(written, '.', ''), '0')) > 15) AS at_risk_count
FROM cells GROUP BY ALL
