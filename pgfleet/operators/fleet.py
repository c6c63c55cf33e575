"""Fleet-level views over the snapshot series: episodes, gaps and inventory.

Episodes use gaps and islands: the snapshots of a server are numbered in
time order, the qualifying snapshots are numbered again among themselves,
and the difference of the two numbers is constant within a run of
consecutive qualifying snapshots.  Numbering is done per server and day
(``series.number_in_order``), so no task holds a server's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import seconds_between
from pgfleet.operators.series import as_of, number_in_order, previous_points, running_max
from pgfleet.operators.sessions import replica_name
from pgfleet.schemas import K

SATURATION_PCT = 80
LAG_ALERT_BYTES = 16 * 1024 * 1024


def number_snapshots(snapshots: DataFrame) -> DataFrame:
    """(instance_id, snapshot_ts, _seq): distinct snapshots numbered per server in time order."""
    return number_in_order(snapshots.select(*K).distinct(), ["instance_id"], "snapshot_ts")


def runs(marked: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_run`` to qualifying rows numbered by ``_seq``: equal within consecutive runs per ``keys``."""
    ranked = number_in_order(marked, keys, "snapshot_ts", "_rank")
    return ranked.withColumn("_run", F.col("_seq") - F.col("_rank")).drop("_rank")


def connection_saturation(backends_pct: DataFrame, snapshots: DataFrame, threshold: int = SATURATION_PCT) -> DataFrame:
    """Episodes in which a server used at least ``threshold`` percent of its connections.

    ``backends_pct`` holds (K, stat_value) of the backends_pct metric; every
    snapshot of the server counts in the numbering, so one below the
    threshold (or without a value) ends an episode.
    """
    seq = number_snapshots(snapshots)
    hot = backends_pct.filter(F.col("stat_value") >= F.lit(threshold)).join(seq, K)
    r = runs(hot, ["instance_id"])
    return r.groupBy("instance_id", "_run").agg(
        F.min("snapshot_ts").alias("start_ts"),
        F.max("snapshot_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("stat_value").cast("bigint").alias("max_pct"),
    ).drop("_run")


def largest_lags(lag_rows: DataFrame) -> DataFrame:
    """(K, replica, lag): the largest known lag of each replica name per primary snapshot."""
    lag = lag_rows.filter(F.col("stat_value").isNotNull()).withColumn("replica", replica_name())
    return lag.groupBy(*K, "replica").agg(F.max("stat_value").alias("lag"))


def replication_lag_alerts(lag_rows: DataFrame, primary_snapshots: DataFrame, threshold: int = LAG_ALERT_BYTES) -> DataFrame:
    """Episodes in which a streaming replica stayed at least ``threshold`` bytes behind.

    The largest lag of a replica name per primary snapshot is compared with
    the threshold; consecutive primary snapshots of the server form a run.
    """
    per_snap = largest_lags(lag_rows)
    seq = number_snapshots(primary_snapshots)
    hot = per_snap.filter(F.col("lag") >= F.lit(threshold)).join(seq, K)
    r = runs(hot, ["instance_id", "replica"])
    return r.groupBy("instance_id", "replica", "_run").agg(
        F.min("snapshot_ts").alias("start_ts"),
        F.max("snapshot_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("lag").cast("bigint").alias("max_lag_b"),
    ).drop("_run")


def replica_catchup_time(alerts: DataFrame, lag_rows: DataFrame, threshold: int = LAG_ALERT_BYTES) -> DataFrame:
    """When each replica of a lag alert was first seen below ``threshold`` again, and how long that took.

    A snapshot without a known lag is no recovery.  An alert that never ends
    keeps its row.
    """
    low = largest_lags(lag_rows).filter(F.col("lag") < F.lit(threshold))
    low = low.select("instance_id", "replica", F.col("snapshot_ts").alias("end_ts"), F.col("snapshot_ts").alias("recovered_ts"))
    found = as_of(alerts.select("instance_id", "replica", "start_ts", "end_ts"), low, ["instance_id", "replica"], "end_ts", "_low", after=True)
    found = found.withColumn("recovered_ts", F.col("_low.recovered_ts"))
    return found.select("instance_id", "replica", "start_ts", "recovered_ts", seconds_between("start_ts", "recovered_ts").alias("catchup_s"))


def replication_topology(standbys: DataFrame, lag_rows: DataFrame) -> DataFrame:
    """The primary that each standby follows at each of its snapshots, and its lag from both ends.

    ``standbys`` holds (K, ms_lag) of standby snapshots.  A standby follows
    the primary that listed it last, up to the standby's own snapshot; of
    two at the same time, the one with the smaller name.  A standby that no
    primary has listed yet keeps its row.
    """
    listed = lag_rows.select(replica_name().alias("_standby"), "snapshot_ts", F.col("instance_id").alias("primary_id"), "stat_value")
    listed = listed.join(standbys.select(F.col("instance_id").alias("_standby")).distinct(), "_standby", "left_semi")
    listed = listed.groupBy("_standby", "snapshot_ts", "primary_id").agg(F.max("stat_value").alias("byte_lag"))
    first = F.min(F.struct("primary_id", "byte_lag")).alias("_first")
    listed = listed.groupBy("_standby", "snapshot_ts").agg(first).select(
        F.col("_standby").alias("instance_id"), "snapshot_ts", "_first.*", F.col("snapshot_ts").alias("primary_ts")
    )
    found = as_of(standbys, listed, ["instance_id"], "snapshot_ts", "_primary")
    return found.select(*K, "_primary.primary_id", "_primary.primary_ts", "_primary.byte_lag", "ms_lag")


def incidents(alerts: DataFrame) -> DataFrame:
    """Largest sets of alerts of a server that overlap in time, directly or through others.

    ``alerts`` holds one row per alert: ``instance_id``, ``kind``,
    ``start_ts`` and ``end_ts``, both ends included.  An alert opens an
    incident if it starts after all alerts before it have ended.
    """
    a = running_max(alerts, ["instance_id"], "start_ts", F.col("end_ts"), "_until", earlier_only=True)
    opens = F.col("_until").isNull() | (F.col("start_ts") > F.col("_until"))
    a = running_max(a, ["instance_id"], "start_ts", F.when(opens, F.col("start_ts")), "_incident")
    return a.groupBy("instance_id", F.col("_incident").alias("start_ts")).agg(
        F.max("end_ts").alias("end_ts"), F.count(F.lit(1)).alias("alerts"), F.sort_array(F.collect_set("kind")).alias("kinds")
    )


def snapshot_gaps(snapshots: DataFrame, factor: float = 1.5) -> DataFrame:
    """Intervals between consecutive snapshots longer than ``factor`` times the server's median.

    The median is the lower median of the server's intervals (element
    floor((n - 1) / 2) of the sorted list).  Consecutive pairs come from the
    day-bucketed previous-point lookup.  For the median, intervals are counted
    per millisecond, and only those of the millisecond that holds it are put
    in order.
    """
    s = snapshots.select(*K).distinct()
    pairs = previous_points(s, ["instance_id"], "snapshot_ts", {"start": F.col("snapshot_ts")})
    iv = pairs.select("instance_id", F.col("start__prev").alias("gap_start"), F.col("snapshot_ts").alias("gap_end")).filter(
        F.col("gap_start").isNotNull()
    )
    iv = iv.withColumn("gap_s", seconds_between("gap_start", "gap_end"))
    iv = iv.withColumn("_ms", F.floor(F.col("gap_s") * F.lit(1000)))
    by_ms = Window.partitionBy("instance_id").orderBy("_ms")
    counts = iv.groupBy("instance_id", "_ms").agg(F.count(F.lit(1)).alias("_n")).select(
        "*", F.sum("_n").over(by_ms).alias("_upto"), F.sum("_n").over(Window.partitionBy("instance_id")).alias("_all")
    )
    nth = F.floor((F.col("_all") - F.lit(1)) / F.lit(2)) + F.lit(1) - (F.col("_upto") - F.col("_n"))
    middle = counts.withColumn("_nth", nth).filter(F.col("_nth").between(F.lit(1), F.col("_n"))).select("instance_id", "_ms", "_nth")
    inside = Window.partitionBy("instance_id").orderBy("gap_s")
    median = iv.join(middle, ["instance_id", "_ms"]).withColumn("_rn", F.row_number().over(inside)).filter(
        F.col("_rn") == F.col("_nth")
    ).select("instance_id", F.col("gap_s").alias("median_s"))
    return iv.join(median, "instance_id").filter(F.col("gap_s") > F.col("median_s") * F.lit(factor)).select(
        "instance_id", "gap_start", "gap_end", "gap_s", "median_s"
    )


def instance_inventory(states: DataFrame, server_catalog: DataFrame, replicas: DataFrame) -> DataFrame:
    """Each server's version, role, connection limit, databases, replicas and time range."""
    latest = F.max_by(F.struct("server_version", "is_in_recovery", "max_connections"), "snapshot_ts")
    inv = states.groupBy("instance_id").agg(
        latest.alias("_l"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct("snapshot_ts").alias("snapshots"),
    )
    dbs = server_catalog.groupBy("instance_id").agg(F.max_by(F.size("databases"), "snapshot_ts").cast("int").alias("databases"))
    last = inv.select("instance_id", F.col("last_seen").alias("snapshot_ts"))
    reps = replicas.join(last, K, "left_semi").groupBy("instance_id").agg(F.countDistinct("application_name").alias("replicas"))
    return (
        inv.join(dbs, "instance_id", "left")
        .join(reps, "instance_id", "left")
        .select(
            "instance_id",
            "_l.server_version",
            "_l.is_in_recovery",
            "_l.max_connections",
            "first_seen",
            "last_seen",
            "snapshots",
            "databases",
            F.coalesce(F.col("replicas"), F.lit(0)).cast("bigint").alias("replicas"),
        )
    )
