-- Episodes in which a session stayed blocked by the same other session (DuckDB).
WITH l AS (SELECT DISTINCT * FROM lock_entries),
s AS (SELECT DISTINCT * FROM sessions),
pairs AS (
    SELECT w.instance_id, w.snapshot_ts, w.pid AS blocked_pid, o.pid AS blocking_pid,
        epoch_us(w.snapshot_ts) - epoch_us(bs.query_start) AS lock_us, bs.query AS stmt
    FROM l w
    JOIN l o ON w.instance_id = o.instance_id AND w.snapshot_ts = o.snapshot_ts AND w.locktype = o.locktype
        AND w.database IS NOT DISTINCT FROM o.database AND w.relation IS NOT DISTINCT FROM o.relation
        AND w.page IS NOT DISTINCT FROM o.page AND w.tuple IS NOT DISTINCT FROM o.tuple
        AND w.virtualxid IS NOT DISTINCT FROM o.virtualxid AND w.transactionid IS NOT DISTINCT FROM o.transactionid
        AND w.classid IS NOT DISTINCT FROM o.classid AND w.objid IS NOT DISTINCT FROM o.objid
        AND w.objsubid IS NOT DISTINCT FROM o.objsubid AND w.pid <> o.pid
    JOIN s bs ON bs.instance_id = w.instance_id AND bs.snapshot_ts = w.snapshot_ts AND bs.pid = w.pid
    JOIN s os ON os.instance_id = o.instance_id AND os.snapshot_ts = o.snapshot_ts AND os.pid = o.pid
    WHERE NOT w.granted
), occ AS (
    SELECT instance_id, snapshot_ts, blocked_pid, blocking_pid, max(lock_us) AS lock_us, min(stmt) AS stmt FROM pairs GROUP BY ALL
), seq AS (
    SELECT instance_id, snapshot_ts, row_number() OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS seq
    FROM (SELECT DISTINCT instance_id, snapshot_ts FROM sessions)
), g AS (
    SELECT occ.*, seq.seq - row_number() OVER (PARTITION BY occ.instance_id, blocked_pid, blocking_pid ORDER BY occ.snapshot_ts) AS grp
    FROM occ JOIN seq USING (instance_id, snapshot_ts)
)
SELECT instance_id, blocked_pid, blocking_pid, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS snapshots,
    CAST(max(trunc(lock_us / 1000)) AS BIGINT) AS max_locked_ms, arg_min(stmt, snapshot_ts) AS blocked_statement
FROM g GROUP BY instance_id, blocked_pid, blocking_pid, grp
