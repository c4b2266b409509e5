-- What the daily fingerprints must find, worked out from the rows themselves.
WITH copies AS (
    SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS s, count(*) FILTER (NOT in_source) AS t
    FROM (SELECT *, true AS in_source FROM postings UNION ALL SELECT *, false FROM managed_postings)
    GROUP BY ALL
)
SELECT booked_on, sum(s)::BIGINT AS source_rows, sum(t)::BIGINT AS target_rows,
       CASE WHEN sum(t) = 0 THEN 'missing' WHEN sum(s) = 0 THEN 'extra'
            WHEN bool_and(s = t) THEN 'match' ELSE 'mismatch' END AS status
FROM copies GROUP BY booked_on
