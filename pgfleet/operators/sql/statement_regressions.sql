-- Statements whose mean time per call more than doubled day over day (DuckDB).
WITH snaps AS (
    SELECT instance_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS prev_ts
    FROM (SELECT DISTINCT instance_id, snapshot_ts FROM statements)
), d AS (
    SELECT s.*, CASE WHEN p.snapshot_ts IS NULL OR s.calls < p.calls OR s.total_time < p.total_time THEN s.calls ELSE s.calls - p.calls END AS d_calls,
        CASE WHEN p.snapshot_ts IS NULL OR s.calls < p.calls OR s.total_time < p.total_time THEN s.total_time ELSE s.total_time - p.total_time END AS d_time
    FROM statements s JOIN snaps n USING (instance_id, snapshot_ts)
    LEFT JOIN statements p ON p.instance_id = s.instance_id AND p.snapshot_ts = n.prev_ts
        AND p.userid = s.userid AND p.dbid = s.dbid AND p.queryid = s.queryid
    WHERE n.prev_ts IS NOT NULL
), g AS (
    SELECT instance_id, userid, dbid, queryid, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day,
        sum(d_calls) AS calls, CASE WHEN sum(d_calls) <> 0 THEN sum(d_time) / sum(d_calls) END AS mean_ms
    FROM d GROUP BY ALL
)
SELECT a.instance_id, a.userid, a.dbid, a.queryid, a.day, CAST(a.calls AS BIGINT) AS calls, a.mean_ms,
    CAST(b.calls AS BIGINT) AS prev_calls, b.mean_ms AS prev_mean_ms, a.mean_ms / b.mean_ms AS ratio
FROM g a JOIN g b ON b.instance_id = a.instance_id AND b.userid = a.userid AND b.dbid = a.dbid AND b.queryid = a.queryid
    AND b.day = a.day - 1
WHERE a.calls >= 100 AND b.calls >= 100 AND a.mean_ms > 2 * b.mean_ms
