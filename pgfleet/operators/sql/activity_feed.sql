-- The full health feed: every standard metric of every complete snapshot (DuckDB).
SELECT instance_id, snapshot_ts, stat_name, stat_value FROM (
    WITH st AS (
        SELECT DISTINCT instance_id, snapshot_ts FROM instance_state
    ), s AS (
        SELECT *,
               CASE WHEN waiting THEN 'Lock' ELSE wait_event_type END AS wtype,
               epoch_us(snapshot_ts) - epoch_us(query_start) AS q_us,
               epoch_us(snapshot_ts) - epoch_us(state_change) AS s_us,
               epoch_us(snapshot_ts) - epoch_us(xact_start) AS x_us,
               query LIKE 'autovacuum:%' AS vac,
               application_name = 'DBATask' AS dba
        FROM (SELECT DISTINCT * FROM sessions)
    ), a AS (
        SELECT instance_id, snapshot_ts,
            count(*) AS total,
            count(*) FILTER (WHERE state = 'active') AS active,
            count(*) FILTER (WHERE state = 'active' AND q_us > 1000000) AS active_1s,
            max(round_even(q_us / 1000.0::DOUBLE, 0)) FILTER (WHERE state = 'active' AND query IS NOT NULL AND application_name IS NOT NULL AND NOT vac AND NOT dba) AS active_time,
            count(*) FILTER (WHERE state = 'idle') AS idle,
            count(*) FILTER (WHERE state LIKE 'idle in%') AS idle_in_tr,
            count(*) FILTER (WHERE state LIKE 'idle in%' AND s_us > 1000000) AS idle_in_tr_1s,
            max(round_even(s_us / 1000.0::DOUBLE, 0)) FILTER (WHERE state LIKE 'idle in%') AS idle_in_tr_time,
            max(round_even(x_us / 1000.0::DOUBLE, 0)) FILTER (WHERE state IS NOT NULL AND state <> 'idle' AND query IS NOT NULL AND application_name IS NOT NULL AND NOT vac AND NOT dba) AS xact_time,
            count(*) FILTER (WHERE wtype = 'Lock') AS wait_lock,
            count(*) FILTER (WHERE wtype = 'Lock' AND q_us > 1000000) AS wait_lock_1s,
            max(round_even(q_us / 1000.0::DOUBLE, 0)) FILTER (WHERE wtype = 'Lock') AS wait_lock_time,
            count(*) FILTER (WHERE state = 'active' AND vac) AS autovacuum,
            max(round_even(q_us / 1000.0::DOUBLE, 0)) FILTER (WHERE state = 'active' AND vac) AS autovacuum_time,
            count(*) FILTER (WHERE state = 'active' AND dba) AS dba_task_active,
            max(round_even(q_us / 1000.0::DOUBLE, 0)) FILTER (WHERE state = 'active' AND dba) AS dba_task_active_time,
            max(round_even(x_us / 1000.0::DOUBLE, 0)) FILTER (WHERE state IS NOT NULL AND state <> 'idle' AND dba) AS dba_task_xact_time
        FROM s GROUP BY instance_id, snapshot_ts
    ), w AS (
        SELECT st.instance_id, st.snapshot_ts,
            coalesce(total, 0) AS total, coalesce(active, 0) AS active, coalesce(active_1s, 0) AS active_1s,
            coalesce(active_time, 0) AS active_time, coalesce(idle, 0) AS idle, coalesce(idle_in_tr, 0) AS idle_in_tr,
            coalesce(idle_in_tr_1s, 0) AS idle_in_tr_1s, coalesce(idle_in_tr_time, 0) AS idle_in_tr_time,
            coalesce(xact_time, 0) AS xact_time, coalesce(wait_lock, 0) AS wait_lock, coalesce(wait_lock_1s, 0) AS wait_lock_1s,
            coalesce(wait_lock_time, 0) AS wait_lock_time, coalesce(autovacuum, 0) AS autovacuum,
            coalesce(autovacuum_time, 0) AS autovacuum_time, coalesce(dba_task_active, 0) AS dba_task_active,
            coalesce(dba_task_active_time, 0) AS dba_task_active_time, coalesce(dba_task_xact_time, 0) AS dba_task_xact_time
        FROM st LEFT JOIN a USING (instance_id, snapshot_ts)
    )
    SELECT instance_id, snapshot_ts, v.stat_name, CAST(v.stat_value AS BIGINT) AS stat_value
    FROM w CROSS JOIN LATERAL (VALUES
        ('pg_stat_activity.total', total), ('pg_stat_activity.active', active),
        ('pg_stat_activity.active_1s', active_1s), ('pg_stat_activity.active_time', active_time),
        ('pg_stat_activity.idle', idle), ('pg_stat_activity.idle_in_tr', idle_in_tr),
        ('pg_stat_activity.idle_in_tr_1s', idle_in_tr_1s), ('pg_stat_activity.idle_in_tr_time', idle_in_tr_time),
        ('pg_stat_activity.xact_time', xact_time), ('pg_stat_activity.wait_lock', wait_lock),
        ('pg_stat_activity.wait_lock_1s', wait_lock_1s), ('pg_stat_activity.wait_lock_time', wait_lock_time),
        ('pg_stat_activity.autovacuum', autovacuum), ('pg_stat_activity.autovacuum_time', autovacuum_time),
        ('pg_stat_activity.dba_task_active', dba_task_active), ('pg_stat_activity.dba_task_active_time', dba_task_active_time),
        ('pg_stat_activity.dba_task_xact_time', dba_task_xact_time)
    ) AS v(stat_name, stat_value)
)
UNION ALL
SELECT instance_id, snapshot_ts, stat_name, stat_value FROM (
    WITH st AS (
        SELECT DISTINCT instance_id, snapshot_ts, max_connections FROM instance_state
    ), a AS (
        SELECT instance_id, snapshot_ts,
            sum(numbackends) AS nb,
            sum(xact_commit + xact_rollback) AS xact_total,
            sum(xact_commit) AS xact_commit, sum(xact_rollback) AS xact_rollback,
            sum(blks_read) AS blks_read, sum(blks_hit) AS blks_hit,
            sum(tup_returned) AS tup_returned, sum(tup_fetched) AS tup_fetched,
            sum(tup_inserted) AS tup_inserted, sum(tup_updated) AS tup_updated, sum(tup_deleted) AS tup_deleted,
            sum(conflicts) AS conflicts, sum(temp_files) AS temp_files, sum(temp_bytes) AS temp_bytes,
            sum(deadlocks) AS deadlocks
        FROM (SELECT DISTINCT * FROM database_stats) GROUP BY instance_id, snapshot_ts
    ), w AS (
        SELECT st.instance_id, st.snapshot_ts,
            round(CAST(nb AS DECIMAL(38, 10)) * 100 / max_connections, 0) AS backends_pct, a.* EXCLUDE (instance_id, snapshot_ts, nb)
        FROM st LEFT JOIN a USING (instance_id, snapshot_ts)
    )
    SELECT instance_id, snapshot_ts, v.stat_name, CAST(v.stat_value AS BIGINT) AS stat_value
    FROM w CROSS JOIN LATERAL (VALUES
        ('pg_stat_database.backends_pct', backends_pct), ('pg_stat_database.xact_total', xact_total),
        ('pg_stat_database.xact_commit', xact_commit), ('pg_stat_database.xact_rollback', xact_rollback),
        ('pg_stat_database.blks_read', blks_read), ('pg_stat_database.blks_hit', blks_hit),
        ('pg_stat_database.tup_returned', tup_returned), ('pg_stat_database.tup_fetched', tup_fetched),
        ('pg_stat_database.tup_inserted', tup_inserted), ('pg_stat_database.tup_updated', tup_updated),
        ('pg_stat_database.tup_deleted', tup_deleted), ('pg_stat_database.conflicts', conflicts),
        ('pg_stat_database.temp_files', temp_files), ('pg_stat_database.temp_bytes', temp_bytes),
        ('pg_stat_database.deadlocks', deadlocks)
    ) AS v(stat_name, stat_value)
)
UNION ALL
SELECT instance_id, snapshot_ts, stat_name, stat_value FROM (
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
)
UNION ALL
SELECT instance_id, snapshot_ts, stat_name, stat_value FROM (
    SELECT DISTINCT instance_id, snapshot_ts, 'wal_written_b' AS stat_name,
        CAST(('0x' || split_part(current_location, '/', 1))::UBIGINT * 4294967296
             + ('0x' || split_part(current_location, '/', 2))::UBIGINT AS BIGINT) AS stat_value
    FROM instance_state WHERE NOT is_in_recovery
)
UNION ALL
SELECT instance_id, snapshot_ts, stat_name, stat_value FROM (
    WITH p AS (SELECT DISTINCT instance_id, snapshot_ts FROM instance_state WHERE NOT is_in_recovery)
    SELECT r.instance_id, r.snapshot_ts,
        'replication.streaming_' || r.application_name || '_b_lag' AS stat_name,
        CAST(('0x' || split_part(sent_location, '/', 1))::UBIGINT * 4294967296 + ('0x' || split_part(sent_location, '/', 2))::UBIGINT AS BIGINT)
          - CAST(('0x' || split_part(replay_location, '/', 1))::UBIGINT * 4294967296 + ('0x' || split_part(replay_location, '/', 2))::UBIGINT AS BIGINT) AS stat_value
    FROM (SELECT DISTINCT * FROM replica_status) r SEMI JOIN p USING (instance_id, snapshot_ts)
    WHERE r.state = 'streaming'
)
UNION ALL
SELECT instance_id, snapshot_ts, stat_name, stat_value FROM (
    WITH st AS (SELECT DISTINCT instance_id, snapshot_ts, is_in_recovery, last_replay_ts FROM instance_state)
    SELECT instance_id, snapshot_ts, v.stat_name, CAST(v.stat_value AS BIGINT) AS stat_value
    FROM st CROSS JOIN LATERAL (VALUES
        ('replication.is_in_recovery', CASE WHEN is_in_recovery THEN 1 ELSE 0 END),
        ('replication.ms_lag', CASE WHEN is_in_recovery THEN coalesce(trunc((epoch_us(snapshot_ts) - epoch_us(last_replay_ts)) / 1000), 0) ELSE 0 END)
    ) AS v(stat_name, stat_value)
)
UNION ALL
SELECT instance_id, snapshot_ts, stat_name, stat_value FROM (
    SELECT DISTINCT instance_id, snapshot_ts, 'response_time' AS stat_name,
        CAST(trunc((epoch_us(collect_end_ts) - epoch_us(snapshot_ts)) / 1000) AS BIGINT) AS stat_value
    FROM instance_state
)
