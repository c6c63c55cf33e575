-- The ten bgwriter counters per complete snapshot (DuckDB).
WITH st AS (
    SELECT DISTINCT instance_id, snapshot_ts FROM instance_state
), w AS (
    SELECT st.instance_id, st.snapshot_ts, b.* EXCLUDE (instance_id, snapshot_ts)
    FROM st LEFT JOIN (SELECT DISTINCT * FROM bgwriter) b USING (instance_id, snapshot_ts)
)
SELECT instance_id, snapshot_ts, v.stat_name, CAST(v.stat_value AS BIGINT) AS stat_value
FROM w CROSS JOIN LATERAL (VALUES
    ('pg_stat_bgwriter.checkpoints_timed', checkpoints_timed), ('pg_stat_bgwriter.checkpoints_req', checkpoints_req),
    ('pg_stat_bgwriter.checkpoint_write_time', CAST(round_even(checkpoint_write_time, 0) AS BIGINT)),
    ('pg_stat_bgwriter.checkpoint_sync_time', CAST(round_even(checkpoint_sync_time, 0) AS BIGINT)),
    ('pg_stat_bgwriter.buffers_checkpoint', buffers_checkpoint), ('pg_stat_bgwriter.buffers_clean', buffers_clean),
    ('pg_stat_bgwriter.maxwritten_clean', maxwritten_clean), ('pg_stat_bgwriter.buffers_backend', buffers_backend),
    ('pg_stat_bgwriter.buffers_backend_fsync', buffers_backend_fsync), ('pg_stat_bgwriter.buffers_alloc', buffers_alloc)
) AS v(stat_name, stat_value)
