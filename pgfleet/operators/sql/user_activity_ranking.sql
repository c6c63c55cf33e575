-- Daily dense ranking of users by active samples (DuckDB).
WITH u AS (
    SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, usename, count(*) AS samples,
        count(*) FILTER (WHERE state = 'active') AS active_samples, count(DISTINCT instance_id) AS instances
    FROM (SELECT DISTINCT * FROM sessions) WHERE usename IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY day ORDER BY active_samples DESC) AS INTEGER) AS rank FROM u
