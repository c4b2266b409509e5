-- The accounts whose copies are missing, extra, duplicated or changed, and the columns that differ.
SELECT coalesce(s.account_id, t.account_id) AS account_id,
       CASE WHEN t.account_id IS NULL THEN 'missing' WHEN s.account_id IS NULL THEN 'extra'
            WHEN count(*) > 1 THEN 'duplicated' ELSE 'changed' END AS status,
       count(t.account_id) AS target_rows,
       if(status IN ('missing', 'extra'), '', concat_ws(',',
           if(bool_or(s.holder_name IS DISTINCT FROM t.holder_name), 'holder_name', NULL),
           if(bool_or(s.address IS DISTINCT FROM t.address), 'address', NULL),
           if(bool_or(s.product_code IS DISTINCT FROM t.product_code), 'product_code', NULL),
           if(bool_or(s.branch_no IS DISTINCT FROM t.branch_no), 'branch_no', NULL),
           if(bool_or(s.opened_on IS DISTINCT FROM t.opened_on), 'opened_on', NULL),
           if(bool_or(s.closed_on IS DISTINCT FROM t.closed_on), 'closed_on', NULL),
           if(bool_or(s.balance IS DISTINCT FROM t.balance), 'balance', NULL),
           if(bool_or(s.accrued IS DISTINCT FROM t.accrued), 'accrued', NULL),
           if(bool_or(s.risk_score IS DISTINCT FROM t.risk_score), 'risk_score', NULL),
           if(bool_or(s.is_active IS DISTINCT FROM t.is_active), 'is_active', NULL),
           if(bool_or(s.updated_at IS DISTINCT FROM t.updated_at), 'updated_at', NULL))) AS changed_columns
FROM accounts s FULL JOIN (FROM managed_accounts WHERE account_id IS NOT NULL) t ON s.account_id = t.account_id
GROUP BY s.account_id, t.account_id
HAVING status <> 'changed' OR changed_columns <> ''
