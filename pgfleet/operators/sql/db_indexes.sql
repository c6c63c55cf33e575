-- Indexes with their table, definition and usage statistics (DuckDB).
WITH c AS (SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM db_catalog),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog),
st AS (SELECT instance_id, snapshot_ts, dbname, unnest(index_stats, recursive := true) FROM db_catalog),
d AS (SELECT instance_id, snapshot_ts, dbname, unnest(indexes, recursive := true) FROM db_catalog),
t AS (SELECT instance_id, snapshot_ts, unnest(tablespaces, recursive := true) FROM server_catalog)
SELECT c.instance_id, c.snapshot_ts, c.dbname, st.relid AS table_oid, c.oid AS index_oid, n.nspname AS schema_name,
    st.relname AS table_name, c.relname AS index_name, CASE WHEN c.reltablespace <> 0 THEN t.spcname END AS tablespace,
    d.index_def, st.idx_scan, st.idx_tup_read, st.idx_tup_fetch
FROM c
LEFT JOIN n ON n.instance_id = c.instance_id AND n.snapshot_ts = c.snapshot_ts AND n.dbname = c.dbname AND n.oid = c.relnamespace
LEFT JOIN st ON st.instance_id = c.instance_id AND st.snapshot_ts = c.snapshot_ts AND st.dbname = c.dbname AND st.indexrelid = c.oid
LEFT JOIN d ON d.instance_id = c.instance_id AND d.snapshot_ts = c.snapshot_ts AND d.dbname = c.dbname AND d.indexrelid = c.oid
LEFT JOIN t ON t.instance_id = c.instance_id AND t.snapshot_ts = c.snapshot_ts AND t.oid = c.reltablespace
WHERE c.relkind = 'i'
