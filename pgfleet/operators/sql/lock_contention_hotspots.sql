-- Relations waited on most per server and database (DuckDB).
WITH l AS (
    SELECT DISTINCT * FROM lock_entries
    WHERE NOT granted AND locktype IN ('relation', 'tuple') AND relation IS NOT NULL
), per_snap AS (
    SELECT instance_id, database, relation, snapshot_ts, count(*) AS n, count(DISTINCT pid) AS pids
    FROM l GROUP BY ALL
)
SELECT instance_id, database, relation,
    CAST(sum(n) AS BIGINT) AS waiting_rows, count(*) AS snapshots,
    CAST(sum(pids) AS BIGINT) AS waiting_pids, max(pids) AS max_waiters
FROM per_snap GROUP BY ALL
