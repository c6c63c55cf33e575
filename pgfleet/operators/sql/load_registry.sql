-- Validity of each distinct metric definition (DuckDB).
WITH d AS (SELECT DISTINCT * FROM metric_defs),
u AS (SELECT stat_name, count(*) AS uses FROM d GROUP BY ALL)
SELECT d.stat_name, d.stat_group, d.stat_query, d.stat_description,
    d.stat_group IS NOT NULL AND d.stat_query IS NOT NULL AND length(d.stat_name) <= 30
        AND length(d.stat_group) <= 30 AND u.uses = 1 AS valid
FROM d JOIN u USING (stat_name)
