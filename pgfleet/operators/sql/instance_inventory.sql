-- Current inventory of the fleet (DuckDB).
WITH st AS (SELECT DISTINCT * FROM instance_state),
inv AS (
    SELECT instance_id, arg_max(server_version, snapshot_ts) AS server_version, arg_max(is_in_recovery, snapshot_ts) AS is_in_recovery,
        arg_max(max_connections, snapshot_ts) AS max_connections, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
        count(DISTINCT snapshot_ts) AS snapshots
    FROM st GROUP BY ALL
), dbs AS (SELECT instance_id, CAST(arg_max(len(databases), snapshot_ts) AS INTEGER) AS databases FROM server_catalog GROUP BY ALL),
reps AS (
    SELECT r.instance_id, count(DISTINCT r.application_name) AS replicas
    FROM replica_status r JOIN inv ON inv.instance_id = r.instance_id AND inv.last_seen = r.snapshot_ts GROUP BY ALL
)
SELECT inv.*, dbs.databases, coalesce(reps.replicas, 0) AS replicas
FROM inv LEFT JOIN dbs USING (instance_id) LEFT JOIN reps USING (instance_id)
