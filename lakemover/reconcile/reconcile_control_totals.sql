-- Counts and totals of the postings on both sides, by month and currency.
WITH totals AS (
    SELECT date_trunc('month', booked_on)::DATE AS booked_month, currency,
           count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
           coalesce(sum(amount) FILTER (in_source), 0)::DECIMAL(38, 2) AS source_total,
           coalesce(sum(amount) FILTER (NOT in_source), 0)::DECIMAL(38, 2) AS target_total
    FROM (SELECT *, true AS in_source FROM postings UNION ALL SELECT *, false FROM managed_postings)
    GROUP BY ALL
)
SELECT *, target_total - source_total AS total_gap, source_rows = target_rows AND source_total = target_total AS agrees
FROM totals
