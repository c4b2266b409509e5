-- Quoted text gives back every account unchanged.
SELECT * FROM accounts
