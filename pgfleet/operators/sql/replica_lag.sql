-- Byte lag of each streaming replica per primary snapshot (DuckDB).
WITH p AS (SELECT DISTINCT instance_id, snapshot_ts FROM instance_state WHERE NOT is_in_recovery)
SELECT r.instance_id, r.snapshot_ts,
    'replication.streaming_' || r.application_name || '_b_lag' AS stat_name,
    CAST(('0x' || split_part(sent_location, '/', 1))::UBIGINT * 4294967296 + ('0x' || split_part(sent_location, '/', 2))::UBIGINT AS BIGINT)
      - CAST(('0x' || split_part(replay_location, '/', 1))::UBIGINT * 4294967296 + ('0x' || split_part(replay_location, '/', 2))::UBIGINT AS BIGINT) AS stat_value
FROM (SELECT DISTINCT * FROM replica_status) r SEMI JOIN p USING (instance_id, snapshot_ts)
WHERE r.state = 'streaming'
