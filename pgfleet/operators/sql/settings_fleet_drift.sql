-- Disagreement of configured parameter values across the fleet (DuckDB).
WITH latest AS (SELECT instance_id, max(snapshot_ts) AS snapshot_ts FROM settings GROUP BY ALL),
cur AS (SELECT s.* FROM settings s SEMI JOIN latest USING (instance_id, snapshot_ts)),
v AS (SELECT name, reset_val, count(DISTINCT instance_id) AS c FROM cur GROUP BY ALL),
top AS (
    SELECT name, reset_val AS common_value, c FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY c DESC, reset_val ASC NULLS LAST) AS r FROM v
    ) WHERE r = 1
),
per AS (
    SELECT name, count(DISTINCT instance_id) AS n_instances,
        count(DISTINCT reset_val) + max(CASE WHEN reset_val IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM cur GROUP BY ALL
)
SELECT per.name, n_instances, CAST(n_values AS BIGINT) AS n_values, common_value, n_instances - top.c AS n_differing
FROM per JOIN top USING (name)
