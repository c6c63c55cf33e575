-- User-level parameters differing from their reset value (DuckDB).
SELECT instance_id, snapshot_ts, name, setting, reset_val, unit, vartype, context, source
FROM settings WHERE context = 'user' AND setting <> reset_val
