-- Query texts making up at least one percent of a day's active samples, counted exactly (DuckDB).
WITH a AS (
    SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, query
    FROM (SELECT DISTINCT * FROM sessions) WHERE state = 'active' AND query IS NOT NULL
), n AS (SELECT day, count(*) AS n FROM a GROUP BY ALL),
c AS (SELECT day, query, count(*) AS samples FROM a GROUP BY ALL)
SELECT c.day, c.query, c.samples, c.samples / n.n::DOUBLE AS share
FROM c JOIN n USING (day) WHERE c.samples >= 0.01 * n.n
