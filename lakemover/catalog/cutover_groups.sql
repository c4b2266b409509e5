-- Groups found by passing the least name along the dependencies, both ways, until none changes.
WITH RECURSIVE entries AS (
    SELECT [rtrim(databasename, ' '), rtrim(tablename, ' ')] AS node, depends_on
    FROM catalog_tables WHERE tablekind IN ('T', 'V')
), nodes AS (
    SELECT DISTINCT node FROM entries
), links AS (
    SELECT DISTINCT node AS src, [rtrim(d.databasename, ' '), rtrim(d.tablename, ' ')] AS dst
    FROM (SELECT node, unnest(depends_on) AS d FROM entries)
    WHERE src <> dst AND dst IN (FROM nodes)
), ties AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), labels (node, root) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT dst, min(changed.root)
    FROM labels changed JOIN ties ON src = changed.node JOIN recurring.labels known ON known.node = dst
    WHERE changed.root < known.root GROUP BY dst
)
SELECT node[1] AS database_name, node[2] AS table_name, root[1] AS group_database, root[2] AS group_table,
       count(*) OVER (PARTITION BY root) AS group_size,
       count(DISTINCT node[1]) OVER (PARTITION BY root) AS group_databases
FROM labels
