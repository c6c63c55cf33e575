-- Transactions seen open for more than five minutes (DuckDB).
WITH s AS (
    SELECT *, epoch_us(snapshot_ts) - epoch_us(xact_start) AS age_us
    FROM (SELECT DISTINCT * FROM sessions) WHERE xact_start IS NOT NULL
)
SELECT instance_id, pid, xact_start, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
    count(DISTINCT snapshot_ts) AS samples, CAST(trunc(max(age_us) / 1000) AS BIGINT) AS max_age_ms,
    arg_max(usename, snapshot_ts) AS usename, arg_max(datname, snapshot_ts) AS datname,
    arg_max(application_name, snapshot_ts) AS application_name, arg_max(state, snapshot_ts) AS last_state,
    arg_max(query, snapshot_ts) AS last_query
FROM s GROUP BY instance_id, pid, xact_start
HAVING max(age_us) > 300000000
