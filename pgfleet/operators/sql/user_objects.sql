-- Relations and functions in user schemas, de-duplicated per dump (DuckDB).
WITH c AS (SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM db_catalog),
p AS (SELECT instance_id, snapshot_ts, dbname, unnest(procedures, recursive := true) FROM db_catalog),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog),
r AS (SELECT instance_id, snapshot_ts, unnest(roles, recursive := true) FROM server_catalog)
SELECT DISTINCT * FROM (
    SELECT c.instance_id, c.snapshot_ts, c.dbname, n.nspname AS object_schema, c.relname AS object_name,
        CASE c.relkind WHEN 'r' THEN 'TABLE' WHEN 'v' THEN 'VIEW' WHEN 'm' THEN 'MATERIALIZED VIEW' WHEN 'i' THEN 'INDEX'
            WHEN 'S' THEN 'SEQUENCE' WHEN 't' THEN 'TOAST' WHEN 'f' THEN 'FOREING TABLE' WHEN 'c' THEN 'COMPOSITE' END AS object_type,
        coalesce(r.rolname, 'unknown (OID=' || c.relowner || ')') AS object_owner
    FROM c
    JOIN n ON n.instance_id = c.instance_id AND n.snapshot_ts = c.snapshot_ts AND n.dbname = c.dbname AND n.oid = c.relnamespace
    LEFT JOIN r ON r.instance_id = c.instance_id AND r.snapshot_ts = c.snapshot_ts AND r.oid = c.relowner
    WHERE NOT starts_with(n.nspname, 'pg_') AND n.nspname <> 'information_schema'
    UNION ALL
    SELECT p.instance_id, p.snapshot_ts, p.dbname, n.nspname, p.proname || '(' || p.arguments || ')', 'FUNCTION',
        coalesce(r.rolname, 'unknown (OID=' || p.proowner || ')')
    FROM p
    JOIN n ON n.instance_id = p.instance_id AND n.snapshot_ts = p.snapshot_ts AND n.dbname = p.dbname AND n.oid = p.pronamespace
    LEFT JOIN r ON r.instance_id = p.instance_id AND r.snapshot_ts = p.snapshot_ts AND r.oid = p.proowner
    WHERE NOT starts_with(n.nspname, 'pg_') AND n.nspname <> 'information_schema'
)
