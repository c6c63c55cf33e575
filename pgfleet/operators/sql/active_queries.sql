-- Every non-idle session with its transaction, query and state ages (DuckDB).
SELECT instance_id, snapshot_ts, pid, usename, datname, client_addr, application_name,
    snapshot_ts - xact_start AS xact_time,
    CASE WHEN state = 'active' THEN snapshot_ts - query_start ELSE INTERVAL 0 SECOND END AS query_time,
    snapshot_ts - state_change AS state_time,
    CASE WHEN waiting THEN 'Lock' ELSE wait_event_type END AS wait_event_type,
    CASE WHEN waiting THEN NULL ELSE wait_event END AS wait_event,
    state, query
FROM (SELECT DISTINCT * FROM sessions)
WHERE state IS NOT NULL AND state <> 'idle'
