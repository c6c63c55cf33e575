-- Every parameter change between successive settings snapshots of a server (DuckDB).
WITH s AS (
    SELECT *, lag(snapshot_ts) OVER w AS previous_ts, lag(setting) OVER w AS old_setting,
           lag(reset_val) OVER w AS old_reset_val
    FROM settings WINDOW w AS (PARTITION BY instance_id, name ORDER BY snapshot_ts)
)
SELECT instance_id, name, previous_ts, snapshot_ts AS changed_ts, old_setting, setting AS new_setting,
    old_reset_val, reset_val AS new_reset_val, source AS new_source
FROM s
WHERE previous_ts IS NOT NULL
  AND (setting IS DISTINCT FROM old_setting OR reset_val IS DISTINCT FROM old_reset_val)
