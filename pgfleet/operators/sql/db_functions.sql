-- Every function with schema, signature, owner and definition (DuckDB).
WITH p AS (SELECT instance_id, snapshot_ts, dbname, unnest(procedures, recursive := true) FROM db_catalog),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog),
r AS (SELECT instance_id, snapshot_ts, unnest(roles, recursive := true) FROM server_catalog)
SELECT p.instance_id, p.snapshot_ts, p.dbname, p.oid AS function_oid, n.nspname AS schema_name,
    p.proname || '(' || p.identity_arguments || ')' AS function_name,
    coalesce(r.rolname, 'unknown (OID=' || p.proowner || ')') AS function_owner,
    CASE WHEN p.proisagg THEN NULL ELSE p.definition END AS function_def
FROM p
LEFT JOIN n ON n.instance_id = p.instance_id AND n.snapshot_ts = p.snapshot_ts AND n.dbname = p.dbname AND n.oid = p.pronamespace
LEFT JOIN r ON r.instance_id = p.instance_id AND r.snapshot_ts = p.snapshot_ts AND r.oid = p.proowner
