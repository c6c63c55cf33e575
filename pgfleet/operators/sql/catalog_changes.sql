-- Relations created or dropped between successive dumps of each database (DuckDB).
WITH seq AS (
    SELECT instance_id, dbname, snapshot_ts,
        lag(snapshot_ts) OVER w AS prev_ts, lead(snapshot_ts) OVER w AS next_ts
    FROM (SELECT DISTINCT instance_id, dbname, snapshot_ts FROM db_catalog)
    WINDOW w AS (PARTITION BY instance_id, dbname ORDER BY snapshot_ts)
), c AS (SELECT instance_id, dbname, snapshot_ts, unnest(classes, recursive := true) FROM db_catalog)
SELECT c.instance_id, c.dbname, c.snapshot_ts, seq.prev_ts, c.oid, 'added' AS change, c.relname, c.relkind
FROM c JOIN seq USING (instance_id, dbname, snapshot_ts)
WHERE seq.prev_ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM c p WHERE p.instance_id = c.instance_id AND p.dbname = c.dbname AND p.snapshot_ts = seq.prev_ts AND p.oid = c.oid)
UNION ALL
SELECT c.instance_id, c.dbname, seq.next_ts, c.snapshot_ts, c.oid, 'dropped', c.relname, c.relkind
FROM c JOIN seq USING (instance_id, dbname, snapshot_ts)
WHERE seq.next_ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM c n WHERE n.instance_id = c.instance_id AND n.dbname = c.dbname AND n.snapshot_ts = seq.next_ts AND n.oid = c.oid)
