-- What each view reaches through other views.
WITH RECURSIVE entries AS (
    SELECT [rtrim(databasename, ' '), rtrim(tablename, ' ')] AS node, tablekind, depends_on FROM catalog_tables
), objects AS (
    SELECT node, min(tablekind) AS kind,
           EXISTS (FROM external_tables WHERE schemaname = lower(node[1]) || '_ext' AND tablename = lower(node[2]))
               AS in_lake
    FROM entries WHERE tablekind IN ('T', 'V') GROUP BY node
), links AS (
    SELECT node AS src, [rtrim(d.databasename, ' '), rtrim(d.tablename, ' ')] AS dst
    FROM (SELECT node, unnest(depends_on) AS d FROM entries) JOIN objects USING (node)
    WHERE kind = 'V' AND d.databasename IS NOT NULL AND d.tablename IS NOT NULL
), reached AS (
    SELECT src, dst FROM links
    UNION SELECT r.src, l.dst FROM reached r JOIN links l ON l.src = r.dst
)
SELECT v.node[1] AS database_name, v.node[2] AS view_name, count(*) FILTER (o.kind = 'T') AS base_tables,
       count(*) FILTER (o.kind = 'T' AND NOT o.in_lake) AS absent_tables,
       count(dst) FILTER (o.kind IS NULL) AS unresolved,
       base_tables > 0 AND absent_tables = 0 AND unresolved = 0 AS is_ready
FROM objects v LEFT JOIN reached ON src = v.node LEFT JOIN objects o ON o.node = dst
WHERE v.kind = 'V' GROUP BY v.node
