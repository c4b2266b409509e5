-- The accounts with the legacy lake types. A decimal goes through text to reach its nearest double.
SELECT * REPLACE (
    branch_no::INTEGER AS branch_no,
    strftime(opened_on, '%Y-%m-%d') AS opened_on,
    strftime(closed_on, '%Y-%m-%d') AS closed_on,
    balance::VARCHAR::DOUBLE AS balance,
    accrued::VARCHAR::DOUBLE AS accrued,
    risk_score::DOUBLE AS risk_score,
    regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', '') AS updated_at
)
FROM accounts
