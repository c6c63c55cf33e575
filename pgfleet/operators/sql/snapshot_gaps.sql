-- Intervals longer than 1.5 times the server's lower median interval (DuckDB).
WITH s AS (SELECT DISTINCT instance_id, snapshot_ts FROM instance_state),
iv AS (
    SELECT instance_id, snapshot_ts AS gap_start, lead(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS gap_end FROM s
), g AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0::DOUBLE AS gap_s FROM iv WHERE gap_end IS NOT NULL
), m AS (
    SELECT instance_id, gap_s AS median_s FROM (
        SELECT instance_id, gap_s, row_number() OVER (PARTITION BY instance_id ORDER BY gap_s) AS rn, count(*) OVER (PARTITION BY instance_id) AS n FROM g
    ) WHERE rn = (n - 1) // 2 + 1
)
SELECT g.instance_id, gap_start, gap_end, gap_s, median_s FROM g JOIN m USING (instance_id) WHERE gap_s > 1.5 * median_s
