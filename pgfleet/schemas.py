"""Declared input schemas for the snapshot tables.

Every table except the metric registry carries the snapshot key
K = (instance_id, snapshot_ts).  Schemas are declared, never inferred, so a
file that lacks a column (for example a 9.6 session export without the
``waiting`` flag) still loads with that column set to NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

K = ["instance_id", "snapshot_ts"]
KD = K + ["dbname"]


STR, TS, BOOL = T.StringType(), T.TimestampType(), T.BooleanType()
INT, LONG, SHORT, DOUBLE = T.IntegerType(), T.LongType(), T.ShortType(), T.DoubleType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


INSTANCE_STATE = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("server_version", STR),
        _f("is_in_recovery", BOOL),
        _f("max_connections", INT),
        _f("current_location", STR),
        _f("last_replay_ts", TS),
        _f("collect_end_ts", TS),
        _f("ingest_ts", TS),
    ]
)

# Both server layouts in one schema: 9.6 exports fill the two wait columns,
# 9.5 exports fill ``waiting``.
SESSIONS = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("pid", INT),
        _f("usename", STR),
        _f("datname", STR),
        _f("client_addr", STR),
        _f("application_name", STR),
        _f("xact_start", TS),
        _f("query_start", TS),
        _f("state_change", TS),
        _f("wait_event_type", STR),
        _f("wait_event", STR),
        _f("waiting", BOOL),
        _f("state", STR),
        _f("query", STR),
        _f("ingest_ts", TS),
    ]
)

LOCK_ENTRIES = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("locktype", STR),
        _f("database", LONG),
        _f("relation", LONG),
        _f("page", INT),
        _f("tuple", SHORT),
        _f("virtualxid", STR),
        _f("transactionid", LONG),
        _f("classid", LONG),
        _f("objid", LONG),
        _f("objsubid", SHORT),
        _f("pid", INT),
        _f("mode", STR),
        _f("granted", BOOL),
    ]
)

DATABASE_COUNTERS = [
    "xact_commit",
    "xact_rollback",
    "blks_read",
    "blks_hit",
    "tup_returned",
    "tup_fetched",
    "tup_inserted",
    "tup_updated",
    "tup_deleted",
    "conflicts",
    "temp_files",
    "temp_bytes",
    "deadlocks",
]

DATABASE_STATS = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("datname", STR),
        _f("numbackends", INT),
        _f("xact_commit", LONG),
        _f("xact_rollback", LONG),
        _f("blks_read", LONG),
        _f("blks_hit", LONG),
        _f("tup_returned", LONG),
        _f("tup_fetched", LONG),
        _f("tup_inserted", LONG),
        _f("tup_updated", LONG),
        _f("tup_deleted", LONG),
        _f("conflicts", LONG),
        _f("temp_files", LONG),
        _f("temp_bytes", LONG),
        _f("deadlocks", LONG),
    ]
)

BGWRITER_COUNTERS = [
    "checkpoints_timed",
    "checkpoints_req",
    "checkpoint_write_time",
    "checkpoint_sync_time",
    "buffers_checkpoint",
    "buffers_clean",
    "maxwritten_clean",
    "buffers_backend",
    "buffers_backend_fsync",
    "buffers_alloc",
]

BGWRITER = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("checkpoint_write_time", DOUBLE),
        _f("checkpoint_sync_time", DOUBLE),
        _f("checkpoints_timed", LONG),
        _f("checkpoints_req", LONG),
        _f("buffers_checkpoint", LONG),
        _f("buffers_clean", LONG),
        _f("maxwritten_clean", LONG),
        _f("buffers_backend", LONG),
        _f("buffers_backend_fsync", LONG),
        _f("buffers_alloc", LONG),
    ]
)

REPLICA_STATUS = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("application_name", STR),
        _f("state", STR),
        _f("sent_location", STR),
        _f("replay_location", STR),
    ]
)

STATEMENTS = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("userid", LONG),
        _f("dbid", LONG),
        _f("queryid", LONG),
        _f("query", STR),
        _f("calls", LONG),
        _f("total_time", DOUBLE),
        _f("blk_read_time", DOUBLE),
        _f("blk_write_time", DOUBLE),
    ]
)

SERVER_CATALOG = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("roles", T.ArrayType(T.StructType(
        [
            _f("oid", LONG),
            _f("rolname", STR),
            _f("rolcanlogin", BOOL),
        ]
    ))),
    _f("databases", T.ArrayType(T.StructType(
        [
            _f("oid", LONG),
            _f("datname", STR),
        ]
    ))),
    _f("tablespaces", T.ArrayType(T.StructType(
        [
            _f("oid", LONG),
            _f("spcname", STR),
        ]
    ))),
    ]
)

SETTINGS = T.StructType(
    [
        _f("instance_id", STR),
        _f("snapshot_ts", TS),
        _f("name", STR),
        _f("setting", STR),
        _f("unit", STR),
        _f("vartype", STR),
        _f("context", STR),
        _f("source", STR),
        _f("boot_val", STR),
        _f("reset_val", STR),
        _f("sourcefile", STR),
        _f("sourceline", INT),
    ]
)

# Element types of the nested per-database catalog dump.
CATALOG_LISTS: dict[str, T.StructType] = {
    "namespaces": T.StructType(
        [
            _f("oid", LONG),
            _f("nspname", STR),
        ]
    ),
    "classes": T.StructType(
        [
            _f("oid", LONG),
            _f("relname", STR),
            _f("relnamespace", LONG),
            _f("relkind", STR),
            _f("relowner", LONG),
            _f("reltablespace", LONG),
            _f("reltoastrelid", LONG),
            _f("reloptions", T.ArrayType(STR)),
        ]
    ),
    "table_stats": T.StructType(
        [
            _f("relid", LONG),
            _f("seq_scan", LONG),
            _f("seq_tup_read", LONG),
            _f("idx_scan", LONG),
            _f("idx_tup_fetch", LONG),
            _f("n_tup_ins", LONG),
            _f("n_tup_upd", LONG),
            _f("n_tup_del", LONG),
            _f("n_tup_hot_upd", LONG),
        ]
    ),
    "index_stats": T.StructType(
        [
            _f("relname", STR),
            _f("indexrelid", LONG),
            _f("relid", LONG),
            _f("idx_scan", LONG),
            _f("idx_tup_read", LONG),
            _f("idx_tup_fetch", LONG),
        ]
    ),
    "indexes": T.StructType(
        [
            _f("indexrelid", LONG),
            _f("indrelid", LONG),
            _f("index_def", STR),
        ]
    ),
    "relation_files": T.StructType(
        [
            _f("relid", LONG),
            _f("fork", STR),
            _f("bytes", LONG),
        ]
    ),
    "attributes": T.StructType(
        [
            _f("attrelid", LONG),
            _f("attnum", SHORT),
            _f("attname", STR),
            _f("formatted_type", STR),
            _f("attnotnull", BOOL),
            _f("attisdropped", BOOL),
        ]
    ),
    "procedures": T.StructType(
        [
            _f("oid", LONG),
            _f("proname", STR),
            _f("pronamespace", LONG),
            _f("proowner", LONG),
            _f("prolang", LONG),
            _f("proisagg", BOOL),
            _f("prosecdef", BOOL),
            _f("provolatile", STR),
            _f("prosrc", STR),
            _f("identity_arguments", STR),
            _f("arguments", STR),
            _f("result_type", STR),
            _f("definition", STR),
        ]
    ),
    "languages": T.StructType(
        [
            _f("oid", LONG),
            _f("lanname", STR),
        ]
    ),
}

DB_CATALOG = T.StructType(
    [_f("instance_id", STR), _f("snapshot_ts", TS), _f("dbname", STR)]
    + [_f(name, T.ArrayType(element)) for name, element in CATALOG_LISTS.items()]
)

METRIC_DEFS = T.StructType(
    [_f("stat_name", STR), _f("stat_group", STR), _f("stat_query", STR), _f("stat_description", STR)]
)

TABLES: dict[str, T.StructType] = {
    "instance_state": INSTANCE_STATE,
    "sessions": SESSIONS,
    "lock_entries": LOCK_ENTRIES,
    "database_stats": DATABASE_STATS,
    "bgwriter": BGWRITER,
    "replica_status": REPLICA_STATUS,
    "statements": STATEMENTS,
    "server_catalog": SERVER_CATALOG,
    "settings": SETTINGS,
    "db_catalog": DB_CATALOG,
    "metric_defs": METRIC_DEFS,
}

# Columns that identify a row of each table.  Two rows equal on these columns
# are copies of one delivered row; tables without an identity are compared on
# every column.
IDENTITY: dict[str, list[str] | None] = {
    "instance_state": K,
    "sessions": K + ["pid"],
    "lock_entries": None,
    "database_stats": K + ["datname"],
    "bgwriter": K,
    "replica_status": None,
    "statements": K + ["userid", "dbid", "queryid"],
    "server_catalog": K,
    "settings": K + ["name"],
    "db_catalog": KD,
    "metric_defs": None,
}
