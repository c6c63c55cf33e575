"""Cumulative counters turned into increases, rates and daily summaries.

Counters are kept wide (one row per snapshot, one column per counter) while
the previous point is looked up, so one window pass over one row per
snapshot serves all 25 counters; the rows are only stacked into
``(K, stat_name)`` form afterwards.  The lookup windows hold one day of one
server (see ``series.previous_points``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pgfleet.functions.expressions import seconds_between, utc_day, utc_hour, utc_hour_of_day
from pgfleet.operators.feed import COUNTER_METRICS, FAMILY_METRICS, WAL_METRIC, column_name, feed_wide, replica_lag
from pgfleet.operators.series import previous_points
from pgfleet.sources.tables import FleetTables


def _families_for(metrics: Iterable[str]) -> list[str]:
    wanted = set(metrics)
    return [f for f, names in FAMILY_METRICS.items() if wanted & set(names)]


def counter_points(tables: FleetTables, metrics: Iterable[str] = COUNTER_METRICS) -> DataFrame:
    """Counter points with the value of the preceding point of the same series.

    Returns ``instance_id, snapshot_ts, stat_name, value, prev_value, prev_ts``.
    A series is (instance_id, stat_name); its points are the feed rows of that
    name, so every complete snapshot is a point of the database and bgwriter
    series (with a NULL value if nothing was delivered) while WAL points exist
    only on primary snapshots.
    """
    metrics = [m for m in COUNTER_METRICS if m in set(metrics)]
    wide = feed_wide(tables, _families_for(metrics))
    ts, point_of = F.col("snapshot_ts").alias("t"), {m: "wal" if m == WAL_METRIC else "counters" for m in metrics}
    points = {}
    if "counters" in point_of.values():
        points["counters"] = F.struct(ts, *[column_name(m) for m in metrics if m != WAL_METRIC])
    if WAL_METRIC in metrics:
        # WAL points exist on primaries only: the previous point is the
        # latest earlier primary snapshot, whatever lies between.
        points["wal"] = F.when(~F.col("is_in_recovery"), F.struct(ts, WAL_METRIC))
    base = wide.select("instance_id", "snapshot_ts", "is_in_recovery", *[column_name(m) for m in metrics])
    lagged = previous_points(base, ["instance_id"], "snapshot_ts", points)
    parts = ", ".join(f"'{m}', `{column_name(m)}`, {p}__prev.`{column_name(m)}`, {p}__prev.t" for m, p in point_of.items())
    rows = lagged.select(
        "instance_id",
        "snapshot_ts",
        "is_in_recovery",
        F.expr(f"stack({len(metrics)}, {parts}) AS (stat_name, value, prev_value, prev_ts)"),
    )
    if WAL_METRIC in metrics:
        rows = rows.filter(~((F.col("stat_name") == F.lit(WAL_METRIC)) & F.col("is_in_recovery")))
    return rows.drop("is_in_recovery")


def counter_deltas_detail(tables: FleetTables, metrics: Iterable[str] = COUNTER_METRICS) -> DataFrame:
    """Counter deltas with the interval length kept as ``seconds``.

    ``delta`` is value - previous value when both are known and the counter
    did not decrease; a decrease is a reset (``is_reset``) with a NULL delta.
    ``per_second`` divides the delta by the seconds between the two points.
    """
    pts = counter_points(tables, metrics)
    v, p = F.col("value"), F.col("prev_value")
    both = v.isNotNull() & p.isNotNull()
    seconds = seconds_between("prev_ts", "snapshot_ts")
    delta = F.when(both & (v >= p), v - p)
    return pts.select(
        "instance_id",
        "snapshot_ts",
        "stat_name",
        delta.cast("bigint").alias("delta"),
        (delta.cast("double") / seconds).alias("per_second"),
        (both & (v < p)).alias("is_reset"),
        seconds.alias("seconds"),
    )


def counter_deltas(tables: FleetTables, metrics: Iterable[str] = COUNTER_METRICS) -> DataFrame:
    """Per-interval increases, rates and reset flags of the cumulative feed counters."""
    return counter_deltas_detail(tables, metrics).drop("seconds")


def cache_hit_ratio(tables: FleetTables) -> DataFrame:
    """Daily buffer cache hit ratio per server from the block counter deltas."""
    hit, read = "pg_stat_database.blks_hit", "pg_stat_database.blks_read"
    d = counter_deltas_detail(tables, [hit, read]).filter(F.col("delta").isNotNull())
    agg = d.groupBy("instance_id", utc_day("snapshot_ts").alias("day")).agg(
        F.sum(F.when(F.col("stat_name") == hit, F.col("delta"))).alias("blks_hit"),
        F.sum(F.when(F.col("stat_name") == read, F.col("delta"))).alias("blks_read"),
    )
    total = F.col("blks_hit") + F.col("blks_read")
    return agg.select(
        "instance_id",
        "day",
        F.col("blks_hit").cast("bigint").alias("blks_hit"),
        F.col("blks_read").cast("bigint").alias("blks_read"),
        F.when(total != F.lit(0), F.col("blks_hit").cast("double") / total.cast("double")).alias("hit_ratio"),
    )


def wal_rate(tables: FleetTables) -> DataFrame:
    """Hourly WAL volume and rate per primary."""
    d = counter_deltas_detail(tables, [WAL_METRIC]).filter(F.col("delta").isNotNull())
    agg = d.groupBy("instance_id", utc_hour("snapshot_ts").alias("hour")).agg(
        F.sum("delta").alias("wal_bytes"), F.sum("seconds").alias("seconds")
    )
    return agg.select(
        "instance_id",
        "hour",
        F.col("wal_bytes").cast("bigint").alias("wal_bytes"),
        "seconds",
        (F.col("wal_bytes").cast("double") / F.col("seconds")).alias("bytes_per_second"),
    )


def checkpoint_pressure(tables: FleetTables) -> DataFrame:
    """Daily requested-versus-timed checkpoints and buffer writers per server."""
    names = {
        "checkpoints_timed": "pg_stat_bgwriter.checkpoints_timed",
        "checkpoints_req": "pg_stat_bgwriter.checkpoints_req",
        "write_time_ms": "pg_stat_bgwriter.checkpoint_write_time",
        "buffers_checkpoint": "pg_stat_bgwriter.buffers_checkpoint",
        "buffers_clean": "pg_stat_bgwriter.buffers_clean",
        "buffers_backend": "pg_stat_bgwriter.buffers_backend",
    }
    d = counter_deltas_detail(tables, FAMILY_METRICS["bgwriter"]).filter(F.col("delta").isNotNull())
    agg = d.groupBy("instance_id", utc_day("snapshot_ts").alias("day")).agg(
        *[F.sum(F.when(F.col("stat_name") == F.lit(m), F.col("delta"))).cast("bigint").alias(out) for out, m in names.items()]
    )

    def share(num: str, den: Column) -> Column:
        return F.when(den != F.lit(0), F.col(num).cast("double") / den.cast("double"))

    return agg.select(
        "instance_id",
        "day",
        *names.keys(),
        share("checkpoints_req", F.col("checkpoints_timed") + F.col("checkpoints_req")).alias("req_share"),
        share("buffers_backend", F.col("buffers_checkpoint") + F.col("buffers_clean") + F.col("buffers_backend")).alias("backend_share"),
    )


def counter_events(tables: FleetTables) -> DataFrame:
    """Snapshots where deadlocks, recovery conflicts or temporary files occurred."""
    names = ["pg_stat_database.deadlocks", "pg_stat_database.conflicts", "pg_stat_database.temp_files"]
    d = counter_deltas_detail(tables, names).filter(F.col("delta") > F.lit(0))
    return d.select("instance_id", "snapshot_ts", "stat_name", F.col("delta").alias("increase"), "seconds")


def counter_rate_anomalies(tables: FleetTables, split_ts: str = "2026-11-04 00:00:00", min_points: int = 3, threshold: float = 4.0) -> DataFrame:
    """Flag counter rates that deviate strongly from the server's hourly norm.

    Rates before ``split_ts`` (UTC) train a per (server, counter, hour of day)
    mean and population standard deviation; later rates in a group with at
    least ``min_points`` points and a positive deviation get a z-score, and
    those with ``|z| > threshold`` are returned.
    """
    pts = counter_deltas_detail(tables).filter(F.col("per_second").isNotNull())
    pts = pts.withColumn("hod", utc_hour_of_day("snapshot_ts"))
    split_col = F.unix_micros("snapshot_ts") < _utc_micros(split_ts)
    groups = ["instance_id", "stat_name", "hod"]
    model = (
        pts.filter(split_col)
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("n"), F.avg("per_second").alias("mean"), F.stddev_pop("per_second").alias("std"))
        .filter((F.col("n") >= F.lit(min_points)) & (F.col("std") > F.lit(0)))
    )
    scored = pts.filter(~split_col).join(model, groups, "inner")
    z = (F.col("per_second") - F.col("mean")) / F.col("std")
    return scored.select("instance_id", "snapshot_ts", "stat_name", "per_second", "mean", "std", z.alias("z")).filter(F.abs(F.col("z")) > F.lit(threshold))


def _utc_micros(ts_text: str) -> Column:
    """Microseconds since the epoch of a UTC wall-clock text 'YYYY-MM-DD HH:MM:SS'."""
    t = dt.datetime.fromisoformat(ts_text).replace(tzinfo=dt.timezone.utc)
    return F.lit(int(t.timestamp()) * 1_000_000)


def daily_health(tables: FleetTables) -> DataFrame:
    """One row per server and UTC day rolling the feed up into a health summary.

    Peaks come from the per-snapshot feed (connection usage, sessions, lock
    waits, replay lag) and from the replica lag rows; volumes are sums of
    non-NULL counter deltas (transactions, WAL bytes, deadlocks, temporary
    bytes) of the day.  Each part is reduced to one row per (server, day)
    before the parts are joined.
    """
    wide = feed_wide(tables, ["session", "database", "recovery"]).withColumn("day", utc_day("snapshot_ts"))
    peaks = wide.groupBy("instance_id", "day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max(column_name("pg_stat_database.backends_pct")).alias("max_backends_pct"),
        F.max(column_name("pg_stat_activity.total")).alias("max_sessions"),
        F.max(column_name("pg_stat_activity.active")).alias("max_active"),
        F.max(column_name("pg_stat_activity.wait_lock")).alias("max_lock_waits"),
        F.max(column_name("replication.ms_lag")).alias("max_replay_lag_ms"),
    )
    lag = replica_lag(tables).groupBy("instance_id", utc_day("snapshot_ts").alias("day")).agg(
        F.max("stat_value").alias("max_replica_lag_b")
    )
    names = {
        "transactions": "pg_stat_database.xact_total",
        "wal_bytes": WAL_METRIC,
        "deadlocks": "pg_stat_database.deadlocks",
        "temp_bytes": "pg_stat_database.temp_bytes",
    }
    d = counter_deltas_detail(tables, list(names.values())).filter(F.col("delta").isNotNull())
    volumes = d.groupBy("instance_id", utc_day("snapshot_ts").alias("day")).agg(
        *[F.sum(F.when(F.col("stat_name") == F.lit(m), F.col("delta"))).cast("bigint").alias(out) for out, m in names.items()]
    )
    return (
        peaks.join(lag, ["instance_id", "day"], "left")
        .join(volumes, ["instance_id", "day"], "left")
        .select(
            "instance_id",
            "day",
            "snapshots",
            "max_backends_pct",
            "max_sessions",
            "max_active",
            "max_lock_waits",
            "max_replay_lag_ms",
            "max_replica_lag_b",
            *names.keys(),
        )
    )
