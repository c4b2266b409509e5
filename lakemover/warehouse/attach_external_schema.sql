-- The external schema shows every account unchanged.
SELECT * FROM accounts
