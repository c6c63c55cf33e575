-- The twenty most time-consuming query texts of the fleet per day (DuckDB).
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
    SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, query, count(DISTINCT instance_id) AS instances,
        CAST(sum(d_calls) AS BIGINT) AS calls, sum(d_time) AS total_time_ms
    FROM d GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_time_ms DESC, query) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, query, instances, calls, total_time_ms FROM r WHERE rank <= 20
