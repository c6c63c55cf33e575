-- Ordinary tables with owner, tablespace and access statistics (DuckDB).
WITH c AS (SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM db_catalog),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog),
st AS (SELECT instance_id, snapshot_ts, dbname, unnest(table_stats, recursive := true) FROM db_catalog),
r AS (SELECT instance_id, snapshot_ts, unnest(roles, recursive := true) FROM server_catalog),
t AS (SELECT instance_id, snapshot_ts, unnest(tablespaces, recursive := true) FROM server_catalog)
SELECT c.instance_id, c.snapshot_ts, c.dbname, c.oid AS table_oid, n.nspname AS schema_name, c.relname AS table_name,
    coalesce(r.rolname, 'unknown (OID=' || c.relowner || ')') AS table_owner,
    CASE WHEN c.reltablespace <> 0 THEN t.spcname END AS tablespace,
    st.seq_scan, st.seq_tup_read, st.idx_scan, st.idx_tup_fetch, st.n_tup_ins, st.n_tup_upd, st.n_tup_del, st.n_tup_hot_upd
FROM c
LEFT JOIN n ON n.instance_id = c.instance_id AND n.snapshot_ts = c.snapshot_ts AND n.dbname = c.dbname AND n.oid = c.relnamespace
LEFT JOIN st ON st.instance_id = c.instance_id AND st.snapshot_ts = c.snapshot_ts AND st.dbname = c.dbname AND st.relid = c.oid
LEFT JOIN r ON r.instance_id = c.instance_id AND r.snapshot_ts = c.snapshot_ts AND r.oid = c.relowner
LEFT JOIN t ON t.instance_id = c.instance_id AND t.snapshot_ts = c.snapshot_ts AND t.oid = c.reltablespace
WHERE c.relkind = 'r'
