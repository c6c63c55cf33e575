-- Non-unique indexes never scanned, at each database's latest dump (DuckDB).
WITH latest AS (SELECT instance_id, dbname, max(snapshot_ts) AS snapshot_ts FROM db_catalog GROUP BY ALL),
d AS (SELECT * FROM db_catalog SEMI JOIN latest USING (instance_id, dbname, snapshot_ts)),
c AS (SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM d),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM d),
st AS (SELECT instance_id, snapshot_ts, dbname, unnest(index_stats, recursive := true) FROM d),
x AS (SELECT instance_id, snapshot_ts, dbname, unnest(indexes, recursive := true) FROM d),
f AS (
    SELECT instance_id, snapshot_ts, dbname, relid, sum(bytes) AS bytes
    FROM (SELECT instance_id, snapshot_ts, dbname, unnest(relation_files, recursive := true) FROM d) GROUP BY ALL
)
SELECT c.instance_id, c.dbname, c.snapshot_ts, n.nspname AS schema_name, st.relname AS table_name, c.relname AS index_name,
    c.oid AS index_oid, CAST(coalesce(f.bytes, 0) AS BIGINT) AS index_size, x.index_def
FROM c
LEFT JOIN n ON n.instance_id = c.instance_id AND n.snapshot_ts = c.snapshot_ts AND n.dbname = c.dbname AND n.oid = c.relnamespace
LEFT JOIN st ON st.instance_id = c.instance_id AND st.snapshot_ts = c.snapshot_ts AND st.dbname = c.dbname AND st.indexrelid = c.oid
LEFT JOIN x ON x.instance_id = c.instance_id AND x.snapshot_ts = c.snapshot_ts AND x.dbname = c.dbname AND x.indexrelid = c.oid
LEFT JOIN f ON f.instance_id = c.instance_id AND f.snapshot_ts = c.snapshot_ts AND f.dbname = c.dbname AND f.relid = c.oid
WHERE c.relkind = 'i' AND st.idx_scan = 0 AND x.index_def IS NOT NULL AND NOT starts_with(x.index_def, 'CREATE UNIQUE INDEX')
  AND n.nspname NOT IN ('pg_catalog', 'pg_toast')
