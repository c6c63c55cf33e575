-- Live user columns of every relation; one NULL row for a relation without any (DuckDB).
WITH c AS (SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM db_catalog),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog),
a AS (
    SELECT * FROM (SELECT instance_id, snapshot_ts, dbname, unnest(attributes, recursive := true) FROM db_catalog)
    WHERE attnum > 0 AND attisdropped = false
)
SELECT c.instance_id, c.snapshot_ts, c.dbname, c.oid AS object_oid, n.nspname AS schema_name, c.relname AS object_name,
    CASE c.relkind WHEN 'r' THEN 'table' WHEN 'v' THEN 'view' WHEN 'm' THEN 'materialized view' WHEN 'i' THEN 'index'
        WHEN 'S' THEN 'sequence' WHEN 't' THEN 'toast' WHEN 'f' THEN 'foreign table' WHEN 'c' THEN 'composite' END AS object_type,
    a.attnum AS attribute_num, a.attname AS attribute_name, a.formatted_type AS attribute_type, a.attnotnull AS is_not_null
FROM c
LEFT JOIN n ON n.instance_id = c.instance_id AND n.snapshot_ts = c.snapshot_ts AND n.dbname = c.dbname AND n.oid = c.relnamespace
LEFT JOIN a ON a.instance_id = c.instance_id AND a.snapshot_ts = c.snapshot_ts AND a.dbname = c.dbname AND a.attrelid = c.oid
