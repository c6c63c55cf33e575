-- Bytes and object counts per database dump (DuckDB).
SELECT instance_id, snapshot_ts, dbname,
    CAST(coalesce(list_sum([f.bytes FOR f IN relation_files]), 0) AS BIGINT) AS total_bytes,
    CAST(len(classes) AS BIGINT) AS relations,
    CAST(len([c FOR c IN classes IF c.relkind = 'r']) AS BIGINT) AS tables,
    CAST(len([c FOR c IN classes IF c.relkind = 'i']) AS BIGINT) AS indexes,
    CAST(len(procedures) AS BIGINT) AS functions
FROM db_catalog
