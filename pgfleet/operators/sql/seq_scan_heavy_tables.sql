-- Tables of at least 10 MiB read mostly by sequential scans, at the latest dump (DuckDB).
WITH latest AS (SELECT instance_id, dbname, max(snapshot_ts) AS snapshot_ts FROM db_catalog GROUP BY ALL),
d AS (SELECT * FROM db_catalog SEMI JOIN latest USING (instance_id, dbname, snapshot_ts)),
c AS (SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM d),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM d),
st AS (SELECT instance_id, snapshot_ts, dbname, unnest(table_stats, recursive := true) FROM d),
f AS (
    SELECT instance_id, snapshot_ts, dbname, relid, sum(bytes) AS bytes
    FROM (SELECT instance_id, snapshot_ts, dbname, unnest(relation_files, recursive := true) FROM d) GROUP BY ALL
), i AS (SELECT instance_id, snapshot_ts, dbname, unnest(indexes, recursive := true) FROM d),
ib AS (
    SELECT i.instance_id, i.snapshot_ts, i.dbname, i.indrelid, sum(coalesce(f.bytes, 0)) AS bytes
    FROM i LEFT JOIN f ON f.instance_id = i.instance_id AND f.snapshot_ts = i.snapshot_ts AND f.dbname = i.dbname AND f.relid = i.indexrelid
    GROUP BY ALL
), t AS (
    SELECT c.instance_id, c.dbname, c.oid AS table_oid, n.nspname AS schema_name, c.relname AS table_name,
        st.seq_scan, st.idx_scan, st.seq_tup_read,
        coalesce(own.bytes, 0) + CASE WHEN c.reltoastrelid IS NOT NULL AND c.reltoastrelid <> 0 THEN coalesce(tf.bytes, 0) + coalesce(ti.bytes, 0) ELSE 0 END AS table_size
    FROM c
    LEFT JOIN n ON n.instance_id = c.instance_id AND n.snapshot_ts = c.snapshot_ts AND n.dbname = c.dbname AND n.oid = c.relnamespace
    LEFT JOIN st ON st.instance_id = c.instance_id AND st.snapshot_ts = c.snapshot_ts AND st.dbname = c.dbname AND st.relid = c.oid
    LEFT JOIN f own ON own.instance_id = c.instance_id AND own.snapshot_ts = c.snapshot_ts AND own.dbname = c.dbname AND own.relid = c.oid
    LEFT JOIN f tf ON tf.instance_id = c.instance_id AND tf.snapshot_ts = c.snapshot_ts AND tf.dbname = c.dbname AND tf.relid = c.reltoastrelid
    LEFT JOIN ib ti ON ti.instance_id = c.instance_id AND ti.snapshot_ts = c.snapshot_ts AND ti.dbname = c.dbname AND ti.indrelid = c.reltoastrelid
    WHERE c.relkind = 'r'
)
SELECT instance_id, dbname, table_oid, schema_name, table_name, seq_scan, idx_scan, seq_tup_read,
    seq_tup_read / seq_scan::DOUBLE AS rows_per_seq_scan, CAST(table_size AS BIGINT) AS table_size
FROM t WHERE seq_scan IS NOT NULL AND seq_scan > coalesce(idx_scan, 0) AND table_size >= 10485760
