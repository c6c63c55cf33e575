"""Jobs for the health feed and its counters.

Each job takes a Spark session and a folder of snapshot tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pgfleet.operators import counters, feed, fleet, rollups
from pgfleet.operators.settings import configuration_changes
from pgfleet.plans import activity
from pgfleet.sources.history import read_feed_history, write_feed_history
from pgfleet.sources.storage import cut_lineage, run_folder, stored_copy
from pgfleet.sources.tables import FleetTables, utc


def session_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Seventeen session counts and longest ages per complete snapshot."""
    return feed.fixed_metric_rows(FleetTables(spark, base), ["session"])


def database_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Connection usage and fourteen database counter sums per complete snapshot."""
    return feed.fixed_metric_rows(FleetTables(spark, base), ["database"])


def bgwriter_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The ten background-writer counters per complete snapshot."""
    return feed.fixed_metric_rows(FleetTables(spark, base), ["bgwriter"])


def wal_metrics(spark: SparkSession, base: str) -> DataFrame:
    """WAL bytes written since position zero, per primary snapshot."""
    return feed.fixed_metric_rows(FleetTables(spark, base), ["wal"])


def replica_lag(spark: SparkSession, base: str) -> DataFrame:
    """Byte lag of each streaming replica per primary snapshot."""
    return feed.replica_lag(FleetTables(spark, base))


def recovery_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Standby flag and replay lag in milliseconds per snapshot."""
    return feed.fixed_metric_rows(FleetTables(spark, base), ["recovery"])


def response_time(spark: SparkSession, base: str) -> DataFrame:
    """Duration of the collector's poll per snapshot."""
    return feed.fixed_metric_rows(FleetTables(spark, base), ["response"])


def activity_feed(spark: SparkSession, base: str, history: str | None = None) -> DataFrame:
    """Every standard metric of every complete snapshot, stored by snapshot date.

    Rows go to the ``history`` table, or to a new one.  A rerun replaces the
    dates it covers and leaves the others.  Returns the rows as stored.
    """
    history = history or run_folder(spark, "feed_history")
    write_feed_history(feed.activity_feed(FleetTables(spark, base)), history)
    return read_feed_history(spark, history).drop("snapshot_date")


def metric_feed_wide(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per complete snapshot, for dashboards and joins."""
    return feed.metric_feed_wide(FleetTables(spark, base))


def counter_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Increases, rates and resets of the 25 cumulative feed counters."""
    return counters.counter_deltas(FleetTables(spark, base))


def cache_hit_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Daily buffer cache hit ratio per server."""
    return counters.cache_hit_ratio(FleetTables(spark, base))


def wal_rate(spark: SparkSession, base: str) -> DataFrame:
    """Hourly WAL volume and rate per primary."""
    return counters.wal_rate(FleetTables(spark, base))


def checkpoint_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Daily checkpoint and buffer-writer behaviour per server."""
    return counters.checkpoint_pressure(FleetTables(spark, base))


def counter_events(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots with deadlocks, conflicts or temporary files."""
    return counters.counter_events(FleetTables(spark, base))


def counter_rate_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Counter rates far from the server's hourly norm on the last day."""
    return counters.counter_rate_anomalies(FleetTables(spark, base))


def connection_saturation(spark: SparkSession, base: str) -> DataFrame:
    """Episodes of at least 80 percent connection usage per server."""
    t = FleetTables(spark, base)
    pct = feed.fixed_metric_rows(t, ["database"]).filter(F.col("stat_name") == F.lit("pg_stat_database.backends_pct"))
    return fleet.connection_saturation(pct, t.snapshots())


def replication_lag_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Episodes of a streaming replica at least 16 MiB behind its primary."""
    t = FleetTables(spark, base)
    return fleet.replication_lag_alerts(feed.replica_lag(t), t.snapshots().filter(~F.col("is_in_recovery")))


def snapshot_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes in each server's snapshot series."""
    return fleet.snapshot_gaps(FleetTables(spark, base).snapshots())


def instance_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Current inventory of the fleet."""
    t = FleetTables(spark, base)
    return fleet.instance_inventory(t.snapshots(), t.raw("server_catalog"), t.clean("replica_status"))


def daily_health(spark: SparkSession, base: str) -> DataFrame:
    """Daily health roll-up per server: peaks of the feed and volumes of the counters."""
    return counters.daily_health(FleetTables(spark, base))


def replica_catchup_time(spark: SparkSession, base: str) -> DataFrame:
    """How long each replica took to fall back under the lag threshold, per lag alert."""
    return fleet.replica_catchup_time(replication_lag_alerts(spark, base), replica_lag(spark, base))


def replication_topology(spark: SparkSession, base: str) -> DataFrame:
    """The primary each standby follows at each of its snapshots, and how far it is behind."""
    t = FleetTables(spark, base)
    lag = F.col(feed.column_name("replication.ms_lag")).alias("ms_lag")
    standbys = feed.feed_wide(t, ["recovery"]).filter("is_in_recovery").select("instance_id", "snapshot_ts", lag)
    return fleet.replication_topology(standbys, feed.replica_lag(t))


def incidents(spark: SparkSession, base: str) -> DataFrame:
    """Alert episodes of a server that overlap in time, joined into incidents."""
    sources = [
        (connection_saturation, "start_ts", "end_ts"),
        (replication_lag_alerts, "start_ts", "end_ts"),
        (activity.blocked_episodes, "start_ts", "end_ts"),
        (activity.long_transactions, "first_seen", "last_seen"),
        (snapshot_gaps, "gap_start", "gap_end"),
    ]
    alerts = None
    for job, start, end in sources:
        part = job(spark, base).select("instance_id", F.lit(job.__name__).alias("kind"), F.col(start).alias("start_ts"), F.col(end).alias("end_ts"))
        alerts = part if alerts is None else alerts.unionByName(part)
    return fleet.incidents(cut_lineage(spark, alerts))


def period_comparison(
    spark: SparkSession, base: str, period: tuple[dt.datetime, dt.datetime], baseline: tuple[dt.datetime, dt.datetime]
) -> DataFrame:
    """Every health metric of every server in one period against another.

    Both are (start, end) with the end excluded; moments without a time zone
    are UTC.  Nothing else is read.
    """
    t = FleetTables(spark, base)
    return rollups.compare_periods(t.between(*period), t.between(*baseline))


def settings_change_impact(spark: SparkSession, base: str, hours: int = 6) -> DataFrame:
    """Every health metric of a server in the hours before and after each change of its configuration.

    Only the snapshots of those hours enter the computation.  One that lies
    near several changes counts for each.
    """
    t = FleetTables(spark, base)
    changes = stored_copy(spark, configuration_changes(t.raw("settings")), "configuration-changes")
    periods = rollups.hours_around(changes, hours)
    near = rollups.in_periods(t.raw("instance_state").select("instance_id", "snapshot_ts"), periods, hours)
    near = stored_copy(spark, near.select("instance_id", "snapshot_ts").distinct(), "snapshots-near-changes")
    return rollups.change_impact(t.only(near, feed.FEED_TABLES), changes, periods, hours)


def current_feed(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The full feed of each server's newest snapshot, sorted by server and metric.

    Snapshots after ``as_of`` (UTC; by default there are none) are not read.
    ``position`` is the metric's place in the fixed order of the feed.
    """
    t = FleetTables(spark, base)
    ages = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
    until = utc(as_of) + dt.timedelta(microseconds=1) if as_of else ages[1]
    states = t.between(ages[0], until).raw("instance_state")
    newest = cut_lineage(spark, states.groupBy("instance_id").agg(F.max("snapshot_ts").alias("snapshot_ts")))
    oldest = newest.agg(F.min("snapshot_ts")).first()[0]
    oldest = oldest.astimezone(dt.timezone.utc) if oldest else ages[0]
    rows = feed.activity_feed(t.between(oldest, until).only(newest, feed.FEED_TABLES))
    rows = rows.select("instance_id", "snapshot_ts", feed.metric_position().alias("position"), "stat_name", "stat_value")
    return rows.orderBy("instance_id", "position")
