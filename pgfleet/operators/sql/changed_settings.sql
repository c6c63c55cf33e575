-- Parameters configured away from their built-in default (DuckDB).
SELECT instance_id, snapshot_ts, name, setting, boot_val, unit, vartype, context, source, sourcefile, sourceline
FROM settings WHERE boot_val <> reset_val
