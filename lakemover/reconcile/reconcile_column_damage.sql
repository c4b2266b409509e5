-- The differing cells of accounts that have not changed since they were copied, by column and cause.
WITH pairs AS (
    SELECT s, t FROM accounts s JOIN managed_accounts t
    ON s.account_id = t.account_id
       AND date_trunc('second', s.updated_at) IS NOT DISTINCT FROM date_trunc('second', t.updated_at)
), cells (account_id, column_name, kind, differs, original, copied) AS (
    SELECT s.account_id, cell.* FROM pairs, LATERAL (VALUES
        ('holder_name', 'text', s.holder_name IS DISTINCT FROM t.holder_name, s.holder_name, t.holder_name),
        ('address', 'text', s.address IS DISTINCT FROM t.address, s.address, t.address),
        ('product_code', 'text', s.product_code IS DISTINCT FROM t.product_code, s.product_code, t.product_code),
        ('branch_no', 'other', s.branch_no IS DISTINCT FROM t.branch_no, s.branch_no::TEXT, t.branch_no::TEXT),
        ('opened_on', 'other', s.opened_on IS DISTINCT FROM t.opened_on, s.opened_on::TEXT, t.opened_on::TEXT),
        ('closed_on', 'other', s.closed_on IS DISTINCT FROM t.closed_on, s.closed_on::TEXT, t.closed_on::TEXT),
        ('balance', 'decimal', s.balance IS DISTINCT FROM t.balance, s.balance::TEXT, t.balance::TEXT),
        ('accrued', 'decimal', s.accrued IS DISTINCT FROM t.accrued, s.accrued::TEXT, t.accrued::TEXT),
        ('risk_score', 'other', s.risk_score IS DISTINCT FROM t.risk_score, s.risk_score::TEXT, t.risk_score::TEXT),
        ('is_active', 'other', s.is_active IS DISTINCT FROM t.is_active, s.is_active::TEXT, t.is_active::TEXT),
        ('updated_at', 'time', s.updated_at IS DISTINCT FROM t.updated_at, s.updated_at::TEXT, t.updated_at::TEXT)
    ) cell
), damaged AS (
    SELECT *, if(kind = 'decimal', replace(original, '.', ''), NULL)::HUGEINT AS original_units,
           if(kind = 'decimal', replace(copied, '.', ''), NULL)::HUGEINT AS copied_units
    FROM cells WHERE differs
)
SELECT column_name,
       CASE WHEN original IS NULL AND copied = 'null' THEN 'null_as_word'
            WHEN copied IS NULL THEN 'value_lost'
            WHEN kind = 'text' AND rtrim(original, ' ') = rtrim(copied, ' ') THEN 'padding'
            WHEN kind = 'text' AND starts_with(original, copied) THEN 'cut_short'
            WHEN kind = 'text' AND regexp_replace(original, '[^\x00-\x7F]', '?', 'g') = copied THEN 'encoding'
            WHEN kind = 'time' OR abs(original_units - copied_units) <= abs(original_units) // 1000000000000
                THEN 'precision'
            ELSE 'other' END AS cause,
       count(*) AS cell_count, min(account_id) AS first_account_id
FROM damaged GROUP BY ALL
