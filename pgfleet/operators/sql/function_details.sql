-- Functions in user schemas with types, source, language, volatility and security (DuckDB).
WITH p AS (SELECT instance_id, snapshot_ts, dbname, unnest(procedures, recursive := true) FROM db_catalog),
n AS (SELECT instance_id, snapshot_ts, dbname, unnest(namespaces, recursive := true) FROM db_catalog),
l AS (SELECT instance_id, snapshot_ts, dbname, unnest(languages, recursive := true) FROM db_catalog),
r AS (SELECT instance_id, snapshot_ts, unnest(roles, recursive := true) FROM server_catalog)
SELECT p.instance_id, p.snapshot_ts, p.dbname, p.oid AS function_oid, n.nspname AS function_schema, p.proname AS function_name,
    coalesce(r.rolname, 'unknown (OID=' || p.proowner || ')') AS function_owner,
    p.result_type AS result_data_type, p.arguments AS argument_data_type, p.prosrc AS source_code, l.lanname AS function_language,
    CASE p.provolatile WHEN 'i' THEN 'IMMUTABLE' WHEN 's' THEN 'STABLE' WHEN 'v' THEN 'VOLATILE' END AS function_volatility,
    CASE WHEN p.prosecdef THEN 'SECURITY DEFINER' ELSE 'SECURITY INVOKER' END AS function_security
FROM p
JOIN n ON n.instance_id = p.instance_id AND n.snapshot_ts = p.snapshot_ts AND n.dbname = p.dbname AND n.oid = p.pronamespace
LEFT JOIN l ON l.instance_id = p.instance_id AND l.snapshot_ts = p.snapshot_ts AND l.dbname = p.dbname AND l.oid = p.prolang
LEFT JOIN r ON r.instance_id = p.instance_id AND r.snapshot_ts = p.snapshot_ts AND r.oid = p.proowner
WHERE NOT starts_with(n.nspname, 'pg_') AND n.nspname <> 'information_schema'
