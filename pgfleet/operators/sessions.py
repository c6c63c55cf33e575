"""Reports over session samples: who is connected, what runs, what waits.

All reports read the deduplicated, layout-unified sessions
(``FleetTables.clean('sessions')``) unless they are insensitive to repeated
rows.  Grouping keys that can be hot (a busy user, one application) are
aggregated with Spark's partial aggregation, so a hot key is combined on
the map side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import age_us, inet_sort_key, ms_truncated, query_shape, utc_day, utc_hour
from pgfleet.schemas import K


def connection_summary(sessions: DataFrame, ordered: bool = False) -> DataFrame:
    """Session counts per snapshot by user, database, client and application.

    NULL is its own group value.  ``idle_in_tr`` counts the state
    'idle in transaction' exactly (the aborted form is not included).  With
    ``ordered`` the rows are sorted by snapshot, user, database, client
    address (as a network address) and application, NULLs last; the global
    sort costs an exchange, so it is off by default.
    """
    state = F.col("state")
    out = sessions.groupBy(*K, "usename", "datname", "client_addr", "application_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(state == F.lit("active")).alias("active"),
        F.count_if(state == F.lit("idle in transaction")).alias("idle_in_tr"),
        F.count_if(state == F.lit("idle")).alias("idle"),
    ).select(
        *K,
        F.col("usename").alias("username"),
        F.col("datname").alias("dbname"),
        "client_addr",
        "application_name",
        "total",
        "active",
        "idle_in_tr",
        "idle",
    )
    if ordered:
        out = out.orderBy(
            *K,
            F.col("username").asc_nulls_last(),
            F.col("dbname").asc_nulls_last(),
            inet_sort_key("client_addr").asc_nulls_last(),
            F.col("application_name").asc_nulls_last(),
        )
    return out


def active_queries(sessions: DataFrame, ordered: bool = False) -> DataFrame:
    """Every non-idle session with the ages of its transaction, query and state.

    Ages are exact day-to-second intervals and may be negative (clock skew).
    ``query_time`` is a zero interval unless the session is active.  With
    ``ordered`` the oldest transaction comes first (sessions without one
    last); the global sort is off by default.
    """
    state = F.col("state")
    ts = F.col("snapshot_ts")
    zero = F.make_dt_interval()
    out = sessions.filter(state.isNotNull() & (state != F.lit("idle"))).select(
        *K,
        "pid",
        "usename",
        "datname",
        "client_addr",
        "application_name",
        (ts - F.col("xact_start")).alias("xact_time"),
        F.when(state == F.lit("active"), ts - F.col("query_start")).otherwise(zero).alias("query_time"),
        (ts - F.col("state_change")).alias("state_time"),
        "wait_event_type",
        "wait_event",
        "state",
        "query",
    )
    if ordered:
        out = out.orderBy(*K, F.col("xact_time").desc_nulls_last())
    return out


def wait_event_profile(sessions: DataFrame) -> DataFrame:
    """Daily count of waiting session samples per server and wait event."""
    waiting = sessions.filter(F.col("wait_event_type").isNotNull())
    return waiting.groupBy("instance_id", utc_day("snapshot_ts").alias("day"), "wait_event_type", "wait_event").agg(
        F.count(F.lit(1)).alias("samples"),
        F.countDistinct("snapshot_ts").alias("snapshots"),
        F.count_if(F.col("state") == F.lit("active")).alias("active_samples"),
    )


def long_transactions(sessions: DataFrame, min_age_s: int = 300) -> DataFrame:
    """Transactions seen open for more than ``min_age_s`` seconds.

    A transaction is (instance_id, pid, xact_start).  Its descriptive columns
    come from its latest sample.
    """
    x = sessions.filter(F.col("xact_start").isNotNull()).withColumn("_age_us", age_us("xact_start"))
    last = F.max_by(
        F.struct("usename", "datname", "application_name", F.col("state").alias("last_state"), F.col("query").alias("last_query")),
        F.col("snapshot_ts"),
    )
    agg = x.groupBy("instance_id", "pid", "xact_start").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct("snapshot_ts").alias("samples"),
        F.max("_age_us").alias("_max_us"),
        last.alias("_last"),
    )
    return agg.filter(F.col("_max_us") > F.lit(min_age_s * 1_000_000)).select(
        "instance_id",
        "pid",
        "xact_start",
        "first_seen",
        "last_seen",
        "samples",
        ms_truncated(F.col("_max_us")).cast("bigint").alias("max_age_ms"),
        "_last.usename",
        "_last.datname",
        "_last.application_name",
        "_last.last_state",
        "_last.last_query",
    )


def idle_in_transaction_offenders(sessions: DataFrame, min_idle_s: int = 60) -> DataFrame:
    """Users and applications holding transactions idle for over ``min_idle_s`` seconds."""
    us = age_us("state_change")
    idle = sessions.filter(F.col("state").startswith("idle in") & (us > F.lit(min_idle_s * 1_000_000)))
    return idle.groupBy("instance_id", "usename", "application_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.countDistinct("snapshot_ts").alias("snapshots"),
        F.countDistinct("pid").alias("distinct_pids"),
        F.max(ms_truncated(us)).cast("bigint").alias("max_idle_ms"),
    )


def hourly_session_states(sessions: DataFrame) -> DataFrame:
    """Hourly average and peak number of sessions in each state per server.

    Sessions are first counted per (snapshot, state); the hourly step then
    works on those small counts.  Snapshots of the hour without a state count
    as zero in its average.
    """
    per_snapshot = sessions.groupBy(*K, "state").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", utc_hour("snapshot_ts"))
    snaps = per_snapshot.groupBy("instance_id", "hour").agg(F.countDistinct("snapshot_ts").alias("snapshots"))
    per_state = per_snapshot.groupBy("instance_id", "hour", "state").agg(
        F.sum("n").alias("_sum"), F.max("n").alias("max_sessions")
    )
    return per_state.join(snaps, ["instance_id", "hour"]).select(
        "instance_id",
        "hour",
        "state",
        "snapshots",
        (F.col("_sum").cast("double") / F.col("snapshots")).alias("avg_sessions"),
        F.col("max_sessions").cast("bigint").alias("max_sessions"),
    )


def application_usage(sessions: DataFrame) -> DataFrame:
    """Daily fleet-wide footprint of each client application."""
    return sessions.groupBy(utc_day("snapshot_ts").alias("day"), "application_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("state") == F.lit("active")).alias("active_samples"),
        F.countDistinct("instance_id").alias("instances"),
        F.countDistinct("usename").alias("users"),
    )


def client_fanout(sessions: DataFrame) -> DataFrame:
    """Servers, users and time range reached by each client address."""
    return sessions.filter(F.col("client_addr").isNotNull()).groupBy("client_addr").agg(
        F.countDistinct("instance_id").alias("instances"),
        F.countDistinct("usename").alias("users"),
        F.count(F.lit(1)).alias("samples"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    )


def user_activity_ranking(sessions: DataFrame) -> DataFrame:
    """Daily dense ranking of users by the number of active samples.

    Only the distinct numbers of a day are put in order, not all its users.
    """
    per_user = sessions.filter(F.col("usename").isNotNull()).groupBy(utc_day("snapshot_ts").alias("day"), "usename").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("state") == F.lit("active")).alias("active_samples"),
        F.countDistinct("instance_id").alias("instances"),
    )
    w = Window.partitionBy("day").orderBy(F.col("active_samples").desc())
    ranks = per_user.select("day", "active_samples").distinct().withColumn("rank", F.row_number().over(w).cast("int"))
    return per_user.join(ranks, ["day", "active_samples"]).select(*per_user.columns, "rank")


def approx_distinct_clients(sessions_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct client addresses per server and day.

    A HyperLogLog++ sketch is insensitive to repeated rows, so the raw
    deliveries are read without a deduplication shuffle; sketches are merged
    map-side.  ``rsd`` is the relative standard deviation of the estimate.
    """
    return sessions_raw.filter(F.col("client_addr").isNotNull()).groupBy(
        "instance_id", utc_day("snapshot_ts").alias("day")
    ).agg(F.approx_count_distinct("client_addr", rsd).cast("bigint").alias("distinct_clients"))


def session_age_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile age of active queries.

    ``percentile_approx`` keeps a mergeable quantile summary per group with a
    rank error of at most n / ``accuracy``.
    """
    act = sessions.filter((F.col("state") == F.lit("active")) & F.col("query_start").isNotNull())
    act = act.withColumn("age_ms", age_us("query_start").cast("double") / F.lit(1000.0))
    q = F.percentile_approx("age_ms", [0.5, 0.95, 0.99], accuracy)
    return act.groupBy("instance_id", utc_day("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("age_ms").alias("max_ms")
    ).select(
        "instance_id",
        "day",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_ms",
    )


def frequent_active_queries(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Query texts making up at least ``min_share`` of a day's active samples.

    Raw texts (with literals) are close to unique, so they are not shuffled
    whole.  A first pass counts samples per (day, 64-bit hash of the text),
    combined map-side.  Only hashes at or above the threshold can hold a
    frequent text, and a day has at most ``1 / min_share`` of them; that
    small set picks the candidate rows, whose texts
    are then counted exactly.  A hash collision can only add a candidate,
    never hide a frequent text, and the second pass is exact.
    """
    act = sessions.filter((F.col("state") == F.lit("active")) & F.col("query").isNotNull()).select(
        utc_day("snapshot_ts").alias("day"), "query", F.xxhash64("query").alias("_h")
    )
    per_hash = act.groupBy("day", "_h").agg(F.count(F.lit(1)).alias("_c"))
    totals = per_hash.groupBy("day").agg(F.sum("_c").alias("_n"))
    heavy = per_hash.join(totals, "day").filter(F.col("_c") >= F.col("_n") * F.lit(min_share)).select("day", "_h")
    candidates = act.join(heavy, ["day", "_h"], "left_semi")
    per_text = candidates.groupBy("day", "query").agg(F.count(F.lit(1)).alias("samples"))
    return (
        per_text.join(totals, "day")
        .filter(F.col("samples") >= F.col("_n") * F.lit(min_share))
        .select("day", "query", "samples", (F.col("samples") / F.col("_n")).alias("share"))
    )


def query_shapes(sessions_raw: DataFrame) -> DataFrame:
    """Samples, texts, servers and longest age of each kind of running query per day.

    Rows are counted by the digests of their shape and text, so that no text
    crosses an exchange before equal shapes are combined.  ``sessions_raw``
    may hold repeated deliveries.
    """
    running = sessions_raw.filter((F.col("state") == F.lit("active")) & F.col("query").isNotNull())
    running = running.withColumn("shape", query_shape("query")).withColumn("_shape", F.md5("shape"))
    narrow = running.select(*K, "pid", "_shape", F.md5("query").alias("_text"), ms_truncated(age_us("query_start")).alias("_age"))
    counts = narrow.dropDuplicates(K + ["pid"]).groupBy(utc_day("snapshot_ts").alias("day"), "_shape").agg(
        F.count(F.lit(1)).alias("samples"),
        F.countDistinct("_text").alias("texts"),
        F.countDistinct("instance_id").alias("instances"),
        F.max("_age").cast("bigint").alias("max_age_ms"),
    )
    return counts.join(running.select("_shape", "shape").distinct(), "_shape").select("day", "shape", "samples", "texts", "instances", "max_age_ms")


def replica_name(stat_name: str = "stat_name") -> Column:
    """Replica name inside 'replication.streaming_<name>_b_lag'."""
    prefix, suffix = len("replication.streaming_"), len("_b_lag")
    return F.expr(f"substring({stat_name}, {prefix + 1}, length({stat_name}) - {prefix + suffix})")


def replica_lag_quantiles(lag_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile byte lag per replica, primary and day.

    ``lag_rows`` are replica lag feed rows; the replica is the name inside the
    metric name.
    """
    lag = lag_rows.filter(F.col("stat_value").isNotNull()).withColumn("replica", replica_name())
    q = F.percentile_approx("stat_value", [0.5, 0.99], accuracy)
    return lag.groupBy("instance_id", "replica", utc_day("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("stat_value").alias("max_lag_b")
    ).select("instance_id", "replica", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "max_lag_b")
