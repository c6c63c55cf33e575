-- Table, index and total bytes per relation of each catalog dump (DuckDB).
WITH c AS (
    SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM db_catalog
), f AS (
    SELECT instance_id, snapshot_ts, dbname, relid, sum(bytes) AS bytes
    FROM (SELECT instance_id, snapshot_ts, dbname, unnest(relation_files, recursive := true) FROM db_catalog) GROUP BY ALL
), i AS (
    SELECT instance_id, snapshot_ts, dbname, unnest(indexes, recursive := true) FROM db_catalog
), ib AS (
    SELECT i.instance_id, i.snapshot_ts, i.dbname, i.indrelid, sum(coalesce(f.bytes, 0)) AS bytes
    FROM i LEFT JOIN f ON f.instance_id = i.instance_id AND f.snapshot_ts = i.snapshot_ts AND f.dbname = i.dbname AND f.relid = i.indexrelid
    GROUP BY ALL
), sized AS (
    SELECT c.instance_id, c.snapshot_ts, c.dbname, c.oid,
        coalesce(own.bytes, 0) + CASE WHEN c.reltoastrelid IS NOT NULL AND c.reltoastrelid <> 0
            THEN coalesce(tf.bytes, 0) + coalesce(ti.bytes, 0) ELSE 0 END AS table_size,
        coalesce(oi.bytes, 0) AS indexes_size
    FROM c
    LEFT JOIN f own ON own.instance_id = c.instance_id AND own.snapshot_ts = c.snapshot_ts AND own.dbname = c.dbname AND own.relid = c.oid
    LEFT JOIN f tf ON tf.instance_id = c.instance_id AND tf.snapshot_ts = c.snapshot_ts AND tf.dbname = c.dbname AND tf.relid = c.reltoastrelid
    LEFT JOIN ib ti ON ti.instance_id = c.instance_id AND ti.snapshot_ts = c.snapshot_ts AND ti.dbname = c.dbname AND ti.indrelid = c.reltoastrelid
    LEFT JOIN ib oi ON oi.instance_id = c.instance_id AND oi.snapshot_ts = c.snapshot_ts AND oi.dbname = c.dbname AND oi.indrelid = c.oid
)
SELECT instance_id, snapshot_ts, dbname, oid, CAST(table_size AS BIGINT) AS table_size,
    CAST(indexes_size AS BIGINT) AS indexes_size, CAST(table_size + indexes_size AS BIGINT) AS total_size
FROM sized
