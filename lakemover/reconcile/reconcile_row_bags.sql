-- The postings that source and copy hold a different number of times.
SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS source_copies,
       count(*) FILTER (NOT in_source) AS target_copies
FROM (SELECT *, true AS in_source FROM postings UNION ALL SELECT *, false FROM managed_postings)
GROUP BY ALL HAVING source_copies <> target_copies
