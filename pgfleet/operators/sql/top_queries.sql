-- Each statement's truncated share of calls, time and I/O time per snapshot (DuckDB).
WITH s AS (
    SELECT *, CAST(total_time AS DECIMAL(28, 9)) AS t,
           CAST(blk_read_time AS DECIMAL(28, 9)) + CAST(blk_write_time AS DECIMAL(28, 9)) AS io
    FROM statements
), w AS (
    SELECT *, sum(calls) OVER k AS calls_sum, sum(t) OVER k AS t_sum, sum(io) OVER k AS io_sum
    FROM s WINDOW k AS (PARTITION BY instance_id, snapshot_ts)
), r AS (
    SELECT instance_id, snapshot_ts, unnest(roles, recursive := true) FROM server_catalog
), d AS (
    SELECT instance_id, snapshot_ts, unnest(databases, recursive := true) FROM server_catalog
)
SELECT w.instance_id, w.snapshot_ts, r.rolname AS username, d.datname AS dbname, w.queryid, w.query AS query_text, w.calls,
    CASE WHEN calls_sum <> 0 THEN CAST(CAST((CAST(calls AS HUGEINT) * 10000) // calls_sum AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2)) END AS calls_pct,
    w.total_time,
    CASE WHEN t_sum <> 0 THEN CAST(CAST(trunc(t * 10000 / t_sum) AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2)) END AS total_time_pct,
    w.blk_read_time + w.blk_write_time AS blk_rw_time,
    CASE WHEN io_sum <> 0 THEN CAST(CAST(trunc(io * 10000 / io_sum) AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2)) ELSE 0 END AS blk_rw_time_pct
FROM w
LEFT JOIN r ON r.instance_id = w.instance_id AND r.snapshot_ts = w.snapshot_ts AND r.oid = w.userid
LEFT JOIN d ON d.instance_id = w.instance_id AND d.snapshot_ts = w.snapshot_ts AND d.oid = w.dbid
