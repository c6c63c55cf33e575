-- Share of HOT updates per table at each database's latest dump (DuckDB).
WITH latest AS (SELECT instance_id, dbname, max(snapshot_ts) AS snapshot_ts FROM db_catalog GROUP BY ALL),
d AS (SELECT * FROM db_catalog SEMI JOIN latest USING (instance_id, dbname, snapshot_ts)),
c AS (SELECT instance_id, dbname, unnest(classes, recursive := true) FROM d),
s AS (SELECT instance_id, dbname, unnest(table_stats, recursive := true) FROM d)
SELECT c.instance_id, c.dbname, c.oid, c.relname, s.n_tup_upd, s.n_tup_hot_upd, s.n_tup_hot_upd / s.n_tup_upd::DOUBLE AS hot_ratio
FROM c JOIN s ON s.instance_id = c.instance_id AND s.dbname = c.dbname AND s.relid = c.oid
WHERE c.relkind = 'r' AND s.n_tup_upd > 0
