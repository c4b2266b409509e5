-- The accounts that managed postings point to but the managed accounts lack.
SELECT account_id, count(*) AS posting_rows, min(booked_on) AS first_booked_on, max(booked_on) AS last_booked_on,
       if(account_id IN (SELECT account_id FROM accounts), 'parent_not_copied', 'parent_not_at_source') AS cause
FROM managed_postings ANTI JOIN managed_accounts USING (account_id)
WHERE account_id IS NOT NULL GROUP BY account_id
