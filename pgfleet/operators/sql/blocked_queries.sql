-- Waiting sessions paired with each other session locking the same object (DuckDB).
WITH l AS (SELECT DISTINCT * FROM lock_entries),
s AS (SELECT DISTINCT * FROM sessions)
SELECT w.instance_id, w.snapshot_ts,
    w.snapshot_ts - bs.query_start AS locked_time,
    w.pid AS blocked_pid, bs.usename AS blocked_user,
    o.pid AS blocking_pid, os.usename AS blocking_user,
    bs.query AS blocked_statement, os.query AS current_statement_in_blocking_process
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
