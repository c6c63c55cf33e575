-- Daily buffer cache hit ratio per server (DuckDB).
WITH cd AS (
    WITH st AS (SELECT DISTINCT instance_id, snapshot_ts, is_in_recovery, current_location FROM instance_state),
    db AS (
        SELECT instance_id, snapshot_ts, sum(xact_commit + xact_rollback) AS xact_total, sum(xact_commit) AS xact_commit,
            sum(xact_rollback) AS xact_rollback, sum(blks_read) AS blks_read, sum(blks_hit) AS blks_hit,
            sum(tup_returned) AS tup_returned, sum(tup_fetched) AS tup_fetched, sum(tup_inserted) AS tup_inserted,
            sum(tup_updated) AS tup_updated, sum(tup_deleted) AS tup_deleted, sum(conflicts) AS conflicts,
            sum(temp_files) AS temp_files, sum(temp_bytes) AS temp_bytes, sum(deadlocks) AS deadlocks
        FROM (SELECT DISTINCT * FROM database_stats) GROUP BY ALL
    ), w AS (
        SELECT st.instance_id, st.snapshot_ts, st.is_in_recovery, db.* EXCLUDE (instance_id, snapshot_ts),
            b.* EXCLUDE (instance_id, snapshot_ts, checkpoint_write_time, checkpoint_sync_time),
            CAST(round_even(b.checkpoint_write_time, 0) AS BIGINT) AS checkpoint_write_time,
            CAST(round_even(b.checkpoint_sync_time, 0) AS BIGINT) AS checkpoint_sync_time,
            CASE WHEN NOT st.is_in_recovery THEN CAST(('0x' || split_part(current_location, '/', 1))::UBIGINT * 4294967296
                + ('0x' || split_part(current_location, '/', 2))::UBIGINT AS BIGINT) END AS wal
        FROM st LEFT JOIN db USING (instance_id, snapshot_ts) LEFT JOIN (SELECT DISTINCT * FROM bgwriter) b USING (instance_id, snapshot_ts)
    ), pts AS (
        SELECT instance_id, snapshot_ts, v.stat_name, CAST(v.value AS BIGINT) AS value, v.is_point
        FROM w CROSS JOIN LATERAL (VALUES
            ('pg_stat_database.xact_total', xact_total, true), ('pg_stat_database.xact_commit', xact_commit, true),
            ('pg_stat_database.xact_rollback', xact_rollback, true), ('pg_stat_database.blks_read', blks_read, true),
            ('pg_stat_database.blks_hit', blks_hit, true), ('pg_stat_database.tup_returned', tup_returned, true),
            ('pg_stat_database.tup_fetched', tup_fetched, true), ('pg_stat_database.tup_inserted', tup_inserted, true),
            ('pg_stat_database.tup_updated', tup_updated, true), ('pg_stat_database.tup_deleted', tup_deleted, true),
            ('pg_stat_database.conflicts', conflicts, true), ('pg_stat_database.temp_files', temp_files, true),
            ('pg_stat_database.temp_bytes', temp_bytes, true), ('pg_stat_database.deadlocks', deadlocks, true),
            ('pg_stat_bgwriter.checkpoints_timed', checkpoints_timed, true), ('pg_stat_bgwriter.checkpoints_req', checkpoints_req, true),
            ('pg_stat_bgwriter.checkpoint_write_time', checkpoint_write_time, true), ('pg_stat_bgwriter.checkpoint_sync_time', checkpoint_sync_time, true),
            ('pg_stat_bgwriter.buffers_checkpoint', buffers_checkpoint, true), ('pg_stat_bgwriter.buffers_clean', buffers_clean, true),
            ('pg_stat_bgwriter.maxwritten_clean', maxwritten_clean, true), ('pg_stat_bgwriter.buffers_backend', buffers_backend, true),
            ('pg_stat_bgwriter.buffers_backend_fsync', buffers_backend_fsync, true), ('pg_stat_bgwriter.buffers_alloc', buffers_alloc, true),
            ('wal_written_b', wal, NOT is_in_recovery)
        ) AS v(stat_name, value, is_point)
    ), l AS (
        SELECT *, lag(value) OVER s AS prev_value, lag(snapshot_ts) OVER s AS prev_ts
        FROM pts WHERE is_point WINDOW s AS (PARTITION BY instance_id, stat_name ORDER BY snapshot_ts)
    )
    SELECT instance_id, snapshot_ts, stat_name,
        CASE WHEN value IS NOT NULL AND prev_value IS NOT NULL AND value >= prev_value THEN value - prev_value END AS delta,
        CASE WHEN value IS NOT NULL AND prev_value IS NOT NULL AND value >= prev_value
            THEN (value - prev_value) / ((epoch_us(snapshot_ts) - epoch_us(prev_ts)) / 1000000.0::DOUBLE) END AS per_second,
        coalesce(value IS NOT NULL AND prev_value IS NOT NULL AND value < prev_value, false) AS is_reset
    FROM l
)
SELECT instance_id, day, CAST(hit AS BIGINT) AS blks_hit, CAST(rd AS BIGINT) AS blks_read,
    CASE WHEN hit + rd <> 0 THEN hit / (hit + rd)::DOUBLE END AS hit_ratio
FROM (
    SELECT instance_id, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day,
        sum(delta) FILTER (WHERE stat_name = 'pg_stat_database.blks_hit') AS hit,
        sum(delta) FILTER (WHERE stat_name = 'pg_stat_database.blks_read') AS rd
    FROM cd WHERE stat_name IN ('pg_stat_database.blks_hit', 'pg_stat_database.blks_read') AND delta IS NOT NULL
    GROUP BY ALL
)
