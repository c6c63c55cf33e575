-- Calls and time per statement between successive statement snapshots (DuckDB).
WITH snaps AS (
    SELECT instance_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS prev_ts
    FROM (SELECT DISTINCT instance_id, snapshot_ts FROM statements)
), j AS (
    SELECT s.*, n.prev_ts, p.calls AS p_calls, p.total_time AS p_time,
        p.blk_read_time + p.blk_write_time AS p_blk, p.snapshot_ts AS p_ts
    FROM statements s JOIN snaps n USING (instance_id, snapshot_ts)
    LEFT JOIN statements p ON p.instance_id = s.instance_id AND p.snapshot_ts = n.prev_ts
        AND p.userid = s.userid AND p.dbid = s.dbid AND p.queryid = s.queryid
    WHERE n.prev_ts IS NOT NULL
), f AS (
    SELECT *, p_ts IS NULL AS is_new,
        p_ts IS NOT NULL AND (calls < p_calls OR total_time < p_time) AS is_reset
    FROM j
)
SELECT instance_id, snapshot_ts, prev_ts, userid, dbid, queryid, query,
    CASE WHEN is_new OR is_reset THEN calls ELSE calls - p_calls END AS d_calls,
    CASE WHEN is_new OR is_reset THEN total_time ELSE total_time - p_time END AS d_total_time,
    CASE WHEN is_new OR is_reset THEN blk_read_time + blk_write_time ELSE blk_read_time + blk_write_time - p_blk END AS d_blk_time,
    (epoch_us(snapshot_ts) - epoch_us(prev_ts)) / 1000000.0::DOUBLE AS seconds,
    is_new, is_reset
FROM f
