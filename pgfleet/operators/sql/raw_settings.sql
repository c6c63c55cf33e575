-- Parameters as delivered (DuckDB).
SELECT instance_id, snapshot_ts, name, setting, unit, vartype, context FROM settings
