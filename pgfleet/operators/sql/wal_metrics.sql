-- WAL bytes since position zero per primary snapshot (DuckDB).
SELECT DISTINCT instance_id, snapshot_ts, 'wal_written_b' AS stat_name,
    CAST(('0x' || split_part(current_location, '/', 1))::UBIGINT * 4294967296
         + ('0x' || split_part(current_location, '/', 2))::UBIGINT AS BIGINT) AS stat_value
FROM instance_state WHERE NOT is_in_recovery
