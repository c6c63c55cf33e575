-- Episodes of a streaming replica at least 16 MiB behind its primary (DuckDB).
WITH p AS (
    SELECT instance_id, snapshot_ts, row_number() OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS seq
    FROM (SELECT DISTINCT instance_id, snapshot_ts FROM instance_state WHERE NOT is_in_recovery)
), lag AS (
    SELECT r.instance_id, r.snapshot_ts, r.application_name AS replica,
        max(CAST(('0x' || split_part(sent_location, '/', 1))::UBIGINT * 4294967296 + ('0x' || split_part(sent_location, '/', 2))::UBIGINT AS BIGINT)
          - CAST(('0x' || split_part(replay_location, '/', 1))::UBIGINT * 4294967296 + ('0x' || split_part(replay_location, '/', 2))::UBIGINT AS BIGINT)) AS lag
    FROM (SELECT DISTINCT * FROM replica_status) r SEMI JOIN p USING (instance_id, snapshot_ts)
    WHERE r.state = 'streaming' GROUP BY ALL
), hot AS (
    SELECT lag.*, p.seq, p.seq - row_number() OVER (PARTITION BY lag.instance_id, replica ORDER BY lag.snapshot_ts) AS grp
    FROM lag JOIN p USING (instance_id, snapshot_ts) WHERE lag >= 16777216
)
SELECT instance_id, replica, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS snapshots, max(lag) AS max_lag_b
FROM hot GROUP BY instance_id, replica, grp
