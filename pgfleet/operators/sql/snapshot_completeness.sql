-- Which parts of each snapshot arrived, how often and how late (DuckDB).
WITH k AS (
    SELECT instance_id, snapshot_ts FROM instance_state UNION
    SELECT instance_id, snapshot_ts FROM sessions UNION
    SELECT instance_id, snapshot_ts FROM database_stats UNION
    SELECT instance_id, snapshot_ts FROM bgwriter UNION
    SELECT instance_id, snapshot_ts FROM replica_status
), st AS (SELECT instance_id, snapshot_ts, count(*) AS n, max(ingest_ts) AS i FROM instance_state GROUP BY ALL),
se AS (SELECT instance_id, snapshot_ts, count(*) AS n, max(ingest_ts) AS i FROM (SELECT DISTINCT * FROM sessions) GROUP BY ALL),
db AS (SELECT instance_id, snapshot_ts, count(*) AS n FROM (SELECT DISTINCT * FROM database_stats) GROUP BY ALL),
bg AS (SELECT DISTINCT instance_id, snapshot_ts FROM bgwriter),
re AS (SELECT instance_id, snapshot_ts, count(*) AS n FROM (SELECT DISTINCT * FROM replica_status) GROUP BY ALL)
SELECT k.instance_id, k.snapshot_ts,
    coalesce(st.n, 0) AS state_rows, coalesce(se.n, 0) AS session_rows, coalesce(db.n, 0) AS database_rows,
    bg.instance_id IS NOT NULL AS has_bgwriter, coalesce(re.n, 0) AS replication_rows,
    coalesce(st.n, 0) > 0 AND coalesce(db.n, 0) > 0 AND bg.instance_id IS NOT NULL AS complete,
    (epoch_us(greatest(st.i, se.i)) - epoch_us(k.snapshot_ts)) / 1000000.0::DOUBLE AS delay_s
FROM k
LEFT JOIN st USING (instance_id, snapshot_ts) LEFT JOIN se USING (instance_id, snapshot_ts)
LEFT JOIN db USING (instance_id, snapshot_ts) LEFT JOIN bg USING (instance_id, snapshot_ts)
LEFT JOIN re USING (instance_id, snapshot_ts)
