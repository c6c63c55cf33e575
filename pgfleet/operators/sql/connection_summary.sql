-- Session counts per snapshot by user, database, client and application (DuckDB).
SELECT instance_id, snapshot_ts, usename AS username, datname AS dbname, client_addr, application_name,
    count(*) AS total,
    count(*) FILTER (WHERE state = 'active') AS active,
    count(*) FILTER (WHERE state = 'idle in transaction') AS idle_in_tr,
    count(*) FILTER (WHERE state = 'idle') AS idle
FROM (SELECT DISTINCT * FROM sessions)
GROUP BY ALL
