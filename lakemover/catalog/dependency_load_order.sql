-- Waves found by peeling: an object gets one as soon as all its dependencies have theirs.
WITH RECURSIVE entries AS (
    SELECT [rtrim(databasename, ' '), rtrim(tablename, ' ')] AS node, depends_on
    FROM catalog_tables WHERE tablekind IN ('T', 'V')
), nodes AS (
    SELECT DISTINCT node FROM entries
), links AS (
    SELECT DISTINCT node AS src, [rtrim(d.databasename, ' '), rtrim(d.tablename, ' ')] AS dst
    FROM (SELECT node, unnest(depends_on) AS d FROM entries)
    WHERE src <> dst AND dst IN (FROM nodes)
), waves (node, wave) USING KEY (node) AS (
    SELECT node, 0 FROM nodes ANTI JOIN links ON src = node
    UNION ALL
    SELECT src, max(known.wave) + 1 FROM links LEFT JOIN recurring.waves known ON known.node = dst
    WHERE src IN (SELECT src FROM links JOIN waves ON node = dst)
    GROUP BY src HAVING count(known.wave) = count(*)
)
SELECT node[1] AS database_name, node[2] AS table_name,
       (SELECT count(*) FROM links WHERE src = node) AS direct_dependencies, wave
FROM nodes LEFT JOIN waves USING (node)
