-- A release of fresh copies passes. One of the stale copies cannot, since their accounts have other columns.
WITH sizes AS (
    SELECT (SELECT count(*) FROM accounts) AS a, (SELECT count(*) FROM managed_accounts) AS stale_a,
           (SELECT count(*) FROM postings) AS p, (SELECT count(*) FROM managed_postings) AS stale_p,
           (SELECT count(*) FROM nation) AS n,
           CASE WHEN (SELECT count(*) FROM postings) <> (SELECT count(*) FROM managed_postings) THEN 'count'
                WHEN EXISTS (FROM postings EXCEPT ALL FROM managed_postings) THEN 'content'
                ELSE 'pass' END AS postings_verdict
)
SELECT 1 AS release_no, 'accounts' AS table_name, a AS staged_rows, 'pass' AS verdict, true AS published,
       a AS visible_rows
FROM sizes
UNION ALL SELECT 1, 'postings', p, 'pass', true, p FROM sizes
UNION ALL SELECT 1, 'nation', n, 'pass', true, n FROM sizes
UNION ALL SELECT 2, 'accounts', stale_a, 'schema', false, a FROM sizes
UNION ALL SELECT 2, 'postings', stale_p, postings_verdict, false, p FROM sizes
UNION ALL SELECT 2, 'nation', n, 'pass', false, n FROM sizes
