-- Users and applications leaving transactions idle for over a minute (DuckDB).
SELECT instance_id, usename, application_name, count(*) AS samples, count(DISTINCT snapshot_ts) AS snapshots,
    count(DISTINCT pid) AS distinct_pids,
    CAST(max(trunc((epoch_us(snapshot_ts) - epoch_us(state_change)) / 1000)) AS BIGINT) AS max_idle_ms
FROM (SELECT DISTINCT * FROM sessions)
WHERE state LIKE 'idle in%' AND epoch_us(snapshot_ts) - epoch_us(state_change) > 60000000
GROUP BY ALL
