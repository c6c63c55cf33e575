-- Duration of the collector's poll per snapshot (DuckDB).
SELECT DISTINCT instance_id, snapshot_ts, 'response_time' AS stat_name,
    CAST(trunc((epoch_us(collect_end_ts) - epoch_us(snapshot_ts)) / 1000) AS BIGINT) AS stat_value
FROM instance_state
