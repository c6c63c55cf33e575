-- Standby flag and replay lag in milliseconds per snapshot (DuckDB).
WITH st AS (SELECT DISTINCT instance_id, snapshot_ts, is_in_recovery, last_replay_ts FROM instance_state)
SELECT instance_id, snapshot_ts, v.stat_name, CAST(v.stat_value AS BIGINT) AS stat_value
FROM st CROSS JOIN LATERAL (VALUES
    ('replication.is_in_recovery', CASE WHEN is_in_recovery THEN 1 ELSE 0 END),
    ('replication.ms_lag', CASE WHEN is_in_recovery THEN coalesce(trunc((epoch_us(snapshot_ts) - epoch_us(last_replay_ts)) / 1000), 0) ELSE 0 END)
) AS v(stat_name, stat_value)
