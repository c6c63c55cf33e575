"""The health feed: standard metrics of every complete snapshot.

The feed is computed in two steps.

1. ``feed_wide`` builds one row per complete snapshot (one ``instance_state``
   row) with one column per fixed metric.  Each input is aggregated by the
   snapshot key K in a single pass (seventeen conditional aggregates over the
   sessions, fourteen sums over the databases), pre-aggregated map-side, and
   left-joined to the snapshot list.  All aggregates come out hash-partitioned
   on K, so the joins need no further exchange.
2. ``activity_feed`` turns the wide row into ``(K, stat_name, stat_value)``
   rows with one ``stack`` and appends the per-replica lag rows.

``families`` limits the work to the metric groups a caller needs: a filter
on ``stat_name`` after the stack would not remove the aggregates, so the
families are chosen before the plan is built.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pgfleet.functions.expressions import age_us, ms_half_even, ms_truncated, wal_bytes
from pgfleet.schemas import BGWRITER_COUNTERS, DATABASE_COUNTERS, K
from pgfleet.sources.tables import FleetTables, unify_session_layout

DBA_MARKER = "DBATask"

SESSION_METRICS = [
    "total",
    "active",
    "active_1s",
    "active_time",
    "idle",
    "idle_in_tr",
    "idle_in_tr_1s",
    "idle_in_tr_time",
    "xact_time",
    "wait_lock",
    "wait_lock_1s",
    "wait_lock_time",
    "autovacuum",
    "autovacuum_time",
    "dba_task_active",
    "dba_task_active_time",
    "dba_task_xact_time",
]
DATABASE_METRICS = ["backends_pct", "xact_total"] + DATABASE_COUNTERS
BGWRITER_METRICS = list(BGWRITER_COUNTERS)

FAMILIES = ("session", "database", "bgwriter", "wal", "recovery", "response")

# Full metric name of each fixed feed metric, per family, in feed order.
FAMILY_METRICS: dict[str, list[str]] = {
    "session": [f"pg_stat_activity.{m}" for m in SESSION_METRICS],
    "database": [f"pg_stat_database.{m}" for m in DATABASE_METRICS],
    "bgwriter": [f"pg_stat_bgwriter.{m}" for m in BGWRITER_METRICS],
    "wal": ["wal_written_b"],
    "recovery": ["replication.is_in_recovery", "replication.ms_lag"],
    "response": ["response_time"],
}
FIXED_METRICS = [m for f in FAMILIES for m in FAMILY_METRICS[f]]
FEED_TABLES = ("instance_state", "sessions", "database_stats", "bgwriter", "replica_status")

# The 25 cumulative counters whose successive differences are meaningful:
# the database sums other than backends_pct, the bgwriter counters and WAL.
COUNTER_METRICS = (
    [m for m in FAMILY_METRICS["database"] if m != "pg_stat_database.backends_pct"]
    + FAMILY_METRICS["bgwriter"]
    + ["wal_written_b"]
)

WAL_METRIC = "wal_written_b"
REPLICA_PREFIX = "replication.streaming_"
REPLICA_SUFFIX = "_b_lag"


def column_name(metric: str) -> str:
    """Wide-column name of a metric: each '.' becomes '__'."""
    return metric.replace(".", "__")


def stack_columns(df: DataFrame, keys: list[str], metrics: list[str], name_col: str = "stat_name", value_col: str = "stat_value") -> DataFrame:
    """Columns named by ``column_name(metric)`` to ``(keys, name, value)`` rows."""
    pairs = ", ".join(f"'{m}', `{column_name(m)}`" for m in metrics)
    return df.select(*keys, F.expr(f"stack({len(metrics)}, {pairs}) AS ({name_col}, {value_col})"))


def session_flags(sessions: DataFrame, dba_marker: str = DBA_MARKER) -> DataFrame:
    """Per session row: the snapshot key, pid and the small values the metrics need.

    Flags and ages are computed before any exchange, so query texts and
    names are never shuffled; copies of a row give equal flags, so copies
    can be dropped on this narrow form.
    """
    state, query, app = F.col("state"), F.col("query"), F.col("application_name")
    vacuum = query.startswith("autovacuum:")
    dba = app == F.lit(dba_marker)
    return sessions.select(
        *K,
        "pid",
        (state == F.lit("active")).alias("is_active"),
        (state == F.lit("idle")).alias("is_idle"),
        state.startswith("idle in").alias("is_idle_in"),
        (state.isNotNull() & (state != F.lit("idle"))).alias("is_not_idle"),
        (F.col("wait_event_type") == F.lit("Lock")).alias("is_lock"),
        vacuum.alias("is_vacuum"),
        dba.alias("is_dba"),
        (query.isNotNull() & app.isNotNull() & ~vacuum & ~dba).alias("is_plain"),
        age_us("query_start").alias("q_us"),
        age_us("state_change").alias("s_us"),
        age_us("xact_start").alias("x_us"),
    )


def session_aggregates(sessions: DataFrame, dba_marker: str = DBA_MARKER) -> DataFrame:
    """The seventeen session metrics per snapshot, in one aggregation.

    ``sessions`` are session rows in the unified layout.  They are reduced to
    ``session_flags`` first; copies are dropped on that narrow form
    (map-side first, then by (K, pid)), and the metrics are pre-aggregated
    per K before the final exchange.  Counts use ``count_if`` and maxima
    ``max(CASE ...)`` so the table is scanned once; ages are milliseconds
    rounded half to even while the one-second thresholds compare the
    unrounded microseconds.
    """
    flags = session_flags(sessions, dba_marker).dropDuplicates(K + ["pid"])
    active, idle_in, lock = F.col("is_active"), F.col("is_idle_in"), F.col("is_lock")
    vacuum, dba, plain, not_idle = F.col("is_vacuum"), F.col("is_dba"), F.col("is_plain"), F.col("is_not_idle")
    q_us, s_us, x_us = F.col("q_us"), F.col("s_us"), F.col("x_us")
    over_1s = F.lit(1_000_000)

    def longest(cond: Column, us: Column) -> Column:
        return F.coalesce(F.max(F.when(cond, ms_half_even(us))), F.lit(0).cast("bigint"))

    aggs = {
        "total": F.count(F.lit(1)),
        "active": F.count_if(active),
        "active_1s": F.count_if(active & (q_us > over_1s)),
        "active_time": longest(active & plain, q_us),
        "idle": F.count_if(F.col("is_idle")),
        "idle_in_tr": F.count_if(idle_in),
        "idle_in_tr_1s": F.count_if(idle_in & (s_us > over_1s)),
        "idle_in_tr_time": longest(idle_in, s_us),
        "xact_time": longest(not_idle & plain, x_us),
        "wait_lock": F.count_if(lock),
        "wait_lock_1s": F.count_if(lock & (q_us > over_1s)),
        "wait_lock_time": longest(lock, q_us),
        "autovacuum": F.count_if(active & vacuum),
        "autovacuum_time": longest(active & vacuum, q_us),
        "dba_task_active": F.count_if(active & dba),
        "dba_task_active_time": longest(active & dba, q_us),
        "dba_task_xact_time": longest(not_idle & dba, x_us),
    }
    return flags.groupBy(*K).agg(
        *[expr.cast("bigint").alias(column_name(f"pg_stat_activity.{m}")) for m, expr in aggs.items()]
    )


def database_aggregates(database_stats: DataFrame) -> DataFrame:
    """Sums of the database counters per snapshot, plus the backend count."""
    cols = [F.sum("numbackends").alias("_numbackends")]
    cols.append(F.sum(F.col("xact_commit") + F.col("xact_rollback")).alias(column_name("pg_stat_database.xact_total")))
    cols += [F.sum(c).alias(column_name(f"pg_stat_database.{c}")) for c in DATABASE_COUNTERS]
    return database_stats.groupBy(*K).agg(*cols)


def backends_pct(numbackends: Column, max_connections: Column) -> Column:
    """100 * backends / max_connections, rounded half up, in exact integers.

    round_half_up(100 b / m) = floor((200 b + m) / (2 m)) for b >= 0, m > 0.
    """
    m = F.when(max_connections > F.lit(0), max_connections.cast("bigint"))
    return F.call_function("div", numbackends.cast("bigint") * F.lit(200) + m, m * F.lit(2))


def bgwriter_columns(bgwriter: DataFrame) -> DataFrame:
    """The ten bgwriter counters as metric columns (times rounded half to even)."""
    cols = []
    for c in BGWRITER_COUNTERS:
        v = F.rint(F.col(c)).cast("bigint") if c.endswith("_time") else F.col(c).cast("bigint")
        cols.append(v.alias(column_name(f"pg_stat_bgwriter.{c}")))
    return bgwriter.select(*K, *cols)


def feed_wide(tables: FleetTables, families: Iterable[str] = FAMILIES, dba_marker: str = DBA_MARKER) -> DataFrame:
    """One row per complete snapshot with a column per fixed metric.

    The row set is the distinct ``instance_state`` snapshots; sessions and
    counters of snapshots without a state row are ignored.  Columns are
    ``K, is_in_recovery`` and ``column_name(m)`` for each metric ``m`` of the
    requested families.  Session metrics of a snapshot without sessions are 0;
    database and bgwriter metrics without rows are NULL; ``wal_written_b`` is
    NULL on standbys.
    """
    families = [f for f in FAMILIES if f in set(families)]
    state = tables.snapshots()
    wide = state
    out: list[Column] = [F.col(k) for k in K] + [F.col("is_in_recovery")]
    if "session" in families:
        wide = wide.join(session_aggregates(unify_session_layout(tables.raw("sessions")), dba_marker), K, "left")
        out += [F.coalesce(F.col(column_name(m)), F.lit(0).cast("bigint")).alias(column_name(m)) for m in FAMILY_METRICS["session"]]
    if "database" in families:
        wide = wide.join(database_aggregates(tables.clean("database_stats")), K, "left")
        out.append(backends_pct(F.col("_numbackends"), F.col("max_connections")).alias(column_name("pg_stat_database.backends_pct")))
        out += [F.col(column_name(m)) for m in FAMILY_METRICS["database"][1:]]
    if "bgwriter" in families:
        wide = wide.join(bgwriter_columns(tables.clean("bgwriter")), K, "left")
        out += [F.col(column_name(m)) for m in FAMILY_METRICS["bgwriter"]]
    if "wal" in families:
        out.append(F.when(~F.col("is_in_recovery"), wal_bytes("current_location")).alias(WAL_METRIC))
    if "recovery" in families:
        standby = F.col("is_in_recovery")
        out.append(F.when(standby, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(column_name("replication.is_in_recovery")))
        lag = F.coalesce(ms_truncated(age_us("last_replay_ts")), F.lit(0).cast("bigint"))
        out.append(F.when(standby, lag).otherwise(F.lit(0)).cast("bigint").alias(column_name("replication.ms_lag")))
    if "response" in families:
        out.append(ms_truncated(age_us("snapshot_ts", "collect_end_ts")).cast("bigint").alias("response_time"))
    return wide.select(*out)


def fixed_metric_rows(tables: FleetTables, families: Iterable[str] = FAMILIES, dba_marker: str = DBA_MARKER) -> DataFrame:
    """Fixed feed metrics as ``(K, stat_name, stat_value)`` rows."""
    families = [f for f in FAMILIES if f in set(families)]
    metrics = [m for f in families for m in FAMILY_METRICS[f]]
    wide = feed_wide(tables, families, dba_marker)
    rows = stack_columns(wide, K + ["is_in_recovery"], metrics)
    if "wal" in families:
        rows = rows.filter(~((F.col("stat_name") == F.lit(WAL_METRIC)) & F.col("is_in_recovery")))
    return rows.drop("is_in_recovery")


def replica_lag(tables: FleetTables) -> DataFrame:
    """Byte lag of each streaming replica of each primary snapshot.

    One row per distinct ``replica_status`` row in state ``streaming`` whose
    snapshot is a primary in ``instance_state``; the lag is the sent position
    minus the replayed position.  Two replicas with one name give two rows.
    """
    primaries = tables.snapshots().filter(~F.col("is_in_recovery")).select(*K)
    replicas = tables.clean("replica_status").filter(F.col("state") == F.lit("streaming"))
    return replicas.join(primaries, K, "left_semi").select(
        *K,
        F.concat(F.lit(REPLICA_PREFIX), F.col("application_name"), F.lit(REPLICA_SUFFIX)).alias("stat_name"),
        (wal_bytes("sent_location") - wal_bytes("replay_location")).alias("stat_value"),
    )


def activity_feed(tables: FleetTables, families: Iterable[str] = FAMILIES, include_replicas: bool = True, dba_marker: str = DBA_MARKER, ordered: bool = False) -> DataFrame:
    """The full feed: 46 + N rows per primary snapshot with N streaming replicas, 45 per standby.

    With ``ordered`` the rows are sorted by snapshot and metric name.
    """
    rows = fixed_metric_rows(tables, families, dba_marker)
    if include_replicas:
        rows = rows.unionByName(replica_lag(tables))
    return rows.orderBy(*K, "stat_name") if ordered else rows


def metric_position(stat_name: str = "stat_name") -> Column:
    """Place of a metric in the fixed order of the feed: all replicas share the one after the WAL position."""
    at = FIXED_METRICS.index(WAL_METRIC) + 1
    places = FIXED_METRICS[:at] + [REPLICA_PREFIX] + FIXED_METRICS[at:]
    found = F.array_position(F.array(*map(F.lit, places)), F.col(stat_name))
    return F.when(found > F.lit(0), found).otherwise(F.lit(at + 1)).cast("int")


def metric_feed_wide(tables: FleetTables, dba_marker: str = DBA_MARKER) -> DataFrame:
    """One row per complete snapshot with every fixed metric as a column and the replica count."""
    wide = feed_wide(tables, FAMILIES, dba_marker)
    counts = replica_lag(tables).groupBy(*K).agg(F.count(F.lit(1)).alias("_n"))
    return (
        wide.join(counts, K, "left")
        .withColumn("replica_count", F.coalesce(F.col("_n"), F.lit(0)).cast("int"))
        .drop("_n", "is_in_recovery")
    )
