-- Clean sessions: one row per (instance_id, snapshot_ts, pid), layouts unified (DuckDB).
SELECT DISTINCT instance_id, snapshot_ts, pid, usename, datname, client_addr, application_name, xact_start, query_start, state_change,
    CASE WHEN waiting THEN 'Lock' ELSE wait_event_type END AS wait_event_type,
    CASE WHEN waiting THEN NULL ELSE wait_event END AS wait_event,
    state, query, ingest_ts
FROM sessions
