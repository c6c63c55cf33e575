-- Daily fleet-wide footprint of each client application (DuckDB).
SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, application_name,
    count(*) AS samples, count(*) FILTER (WHERE state = 'active') AS active_samples,
    count(DISTINCT instance_id) AS instances, count(DISTINCT usename) AS users
FROM (SELECT DISTINCT * FROM sessions) GROUP BY ALL
