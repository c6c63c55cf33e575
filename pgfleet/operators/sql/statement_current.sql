-- Latest counters of every statement with its first appearance (DuckDB).
SELECT instance_id, userid, dbid, queryid, max(snapshot_ts) AS snapshot_ts, min(snapshot_ts) AS first_seen,
    arg_max(query, snapshot_ts) AS query, arg_max(calls, snapshot_ts) AS calls, arg_max(total_time, snapshot_ts) AS total_time,
    arg_max(blk_read_time, snapshot_ts) AS blk_read_time, arg_max(blk_write_time, snapshot_ts) AS blk_write_time
FROM statements GROUP BY ALL
