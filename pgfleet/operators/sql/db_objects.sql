-- Every relation of every catalog dump with schema, kind, owner and tablespace (DuckDB).
WITH c AS (SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM db_catalog),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog),
r AS (SELECT instance_id, snapshot_ts, unnest(roles, recursive := true) FROM server_catalog),
t AS (SELECT instance_id, snapshot_ts, unnest(tablespaces, recursive := true) FROM server_catalog)
SELECT c.instance_id, c.snapshot_ts, c.dbname, c.oid AS object_oid, n.nspname AS schema_name, c.relname AS object_name,
    CASE c.relkind WHEN 'r' THEN 'table' WHEN 'v' THEN 'view' WHEN 'm' THEN 'materialized view' WHEN 'i' THEN 'index'
        WHEN 'S' THEN 'sequence' WHEN 't' THEN 'toast' WHEN 'f' THEN 'foreign table' WHEN 'c' THEN 'composite' END AS object_type,
    coalesce(r.rolname, 'unknown (OID=' || c.relowner || ')') AS object_owner,
    CASE WHEN c.reltablespace <> 0 THEN t.spcname END AS tablespace,
    c.reloptions AS object_options
FROM c
LEFT JOIN n ON n.instance_id = c.instance_id AND n.snapshot_ts = c.snapshot_ts AND n.dbname = c.dbname AND n.oid = c.relnamespace
LEFT JOIN r ON r.instance_id = c.instance_id AND r.snapshot_ts = c.snapshot_ts AND r.oid = c.relowner
LEFT JOIN t ON t.instance_id = c.instance_id AND t.snapshot_ts = c.snapshot_ts AND t.oid = c.reltablespace
