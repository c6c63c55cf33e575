-- Seventeen session metrics per complete snapshot, written for DuckDB over
-- views named after the snapshot tables.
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
