-- What each monthly partition of the postings holds, apart from its number of files.
SELECT date_trunc('month', booked_on)::DATE AS booked_month, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_total, max(recorded_at) AS last_recorded_at
FROM postings GROUP BY ALL
