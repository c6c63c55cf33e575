-- Hourly average and peak sessions per state and server (DuckDB).
WITH s AS (SELECT DISTINCT * FROM sessions),
n AS (
    SELECT instance_id, snapshot_ts, state, date_trunc('hour', timezone('UTC', snapshot_ts)) AS hour, count(*) AS n
    FROM s GROUP BY ALL
),
h AS (SELECT instance_id, hour, count(DISTINCT snapshot_ts) AS snapshots FROM n GROUP BY ALL)
SELECT n.instance_id, n.hour, n.state, h.snapshots, sum(n.n) / h.snapshots AS avg_sessions, max(n.n) AS max_sessions
FROM n JOIN h USING (instance_id, hour)
GROUP BY n.instance_id, n.hour, n.state, h.snapshots
