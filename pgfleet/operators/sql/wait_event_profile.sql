-- Daily profile of waiting sessions per server and wait event (DuckDB).
WITH s AS (
    SELECT *, CASE WHEN waiting THEN 'Lock' ELSE wait_event_type END AS wtype,
              CASE WHEN waiting THEN NULL ELSE wait_event END AS wev
    FROM (SELECT DISTINCT * FROM sessions)
)
SELECT instance_id, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, wtype AS wait_event_type, wev AS wait_event,
    count(*) AS samples, count(DISTINCT snapshot_ts) AS snapshots, count(*) FILTER (WHERE state = 'active') AS active_samples
FROM s WHERE wtype IS NOT NULL GROUP BY ALL
