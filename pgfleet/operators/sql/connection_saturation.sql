-- Episodes of at least 80 percent connection usage per server (DuckDB).
WITH st AS (SELECT DISTINCT instance_id, snapshot_ts, max_connections FROM instance_state),
nb AS (SELECT instance_id, snapshot_ts, sum(numbackends) AS nb FROM (SELECT DISTINCT * FROM database_stats) GROUP BY ALL),
p AS (
    SELECT st.instance_id, st.snapshot_ts, CAST(round(CAST(nb AS DECIMAL(38, 10)) * 100 / max_connections, 0) AS BIGINT) AS pct,
        row_number() OVER (PARTITION BY st.instance_id ORDER BY st.snapshot_ts) AS seq
    FROM st LEFT JOIN nb USING (instance_id, snapshot_ts)
), hot AS (
    SELECT *, seq - row_number() OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS grp FROM p WHERE pct >= 80
)
SELECT instance_id, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS snapshots, max(pct) AS max_pct
FROM hot GROUP BY instance_id, grp
