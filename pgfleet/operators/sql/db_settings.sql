-- Parameters in display units (DuckDB).
WITH s AS (
    SELECT *, CASE WHEN regexp_full_match(setting, '[0-9]+') AND length(setting) <= 15 THEN CAST(setting AS HUGEINT) END AS n
    FROM settings
), b AS (
    SELECT *, CASE unit WHEN 'kB' THEN n WHEN '8kB' THEN n * 8 WHEN 'MB' THEN n * 1024 END AS kb,
        CASE unit WHEN 'ms' THEN n WHEN 's' THEN n * 1000 WHEN 'min' THEN n * 60000 END AS ms
    FROM s
)
SELECT instance_id, snapshot_ts, name,
    CASE
        WHEN kb IS NOT NULL AND kb > 0 THEN
            CASE WHEN kb % 1073741824 = 0 THEN (kb // 1073741824) || 'TB' WHEN kb % 1048576 = 0 THEN (kb // 1048576) || 'GB'
                 WHEN kb % 1024 = 0 THEN (kb // 1024) || 'MB' ELSE kb || 'kB' END
        WHEN ms IS NOT NULL AND ms > 0 THEN
            CASE WHEN ms % 86400000 = 0 THEN (ms // 86400000) || 'd' WHEN ms % 3600000 = 0 THEN (ms // 3600000) || 'h'
                 WHEN ms % 60000 = 0 THEN (ms // 60000) || 'min' WHEN ms % 1000 = 0 THEN (ms // 1000) || 's' ELSE ms || 'ms' END
        ELSE setting
    END AS setting,
    context, source, sourcefile, sourceline
FROM b
