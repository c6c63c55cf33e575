-- Connection usage and fourteen database counter sums per complete snapshot (DuckDB).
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
