-- User schemas of each dump, with an empty exclusion list (DuckDB).
SELECT instance_id, snapshot_ts, dbname, nspname AS schemaname
FROM (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog)
WHERE NOT starts_with(nspname, 'pg_') AND nspname <> 'information_schema'
