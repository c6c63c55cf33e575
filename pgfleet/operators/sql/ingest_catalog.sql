-- Flat classes table of the catalog dumps (DuckDB).
SELECT instance_id, snapshot_ts, dbname, unnest(classes, recursive := true) FROM db_catalog
