-- A breadth-first search from every owner, which keeps the depth at which it first meets a database.
WITH RECURSIVE links AS (
    SELECT DISTINCT rtrim(ownername, ' ') AS owner_name, rtrim(databasename, ' ') AS database_name
    FROM catalog_databases WHERE owner_name <> database_name
), below (owner_name, database_name, depth) USING KEY (owner_name, database_name) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT b.owner_name, l.database_name, b.depth + 1
    FROM below b JOIN links l ON l.owner_name = b.database_name
    WHERE b.owner_name <> l.database_name AND NOT EXISTS (
        FROM recurring.below seen WHERE seen.owner_name = b.owner_name AND seen.database_name = l.database_name)
)
SELECT * FROM below
