-- Servers, users and time range reached by each client address (DuckDB).
SELECT client_addr, count(DISTINCT instance_id) AS instances, count(DISTINCT usename) AS users,
    count(*) AS samples, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM (SELECT DISTINCT * FROM sessions) WHERE client_addr IS NOT NULL GROUP BY ALL
