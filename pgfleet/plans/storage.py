"""Jobs that load, validate and store: ingestion, registry, histories.

Every job writes below a new folder of the session's shared checkpoint
folder (``spark.checkpoint.dir``) and returns the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pgfleet.functions.expressions import utc_day, utc_hour
from pgfleet.operators import feed, rollups
from pgfleet.sources import history as H
from pgfleet.sources import ingest as I
from pgfleet.sources import registry as R
from pgfleet.sources.storage import run_folder
from pgfleet.sources.tables import FleetTables, Period

# Groups of user metrics run by ``custom_metric_feed`` when none is named.
DEFAULT_METRIC_GROUPS = ("app", "table_size", "replication", "disk")


def ingest_sessions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load session deliveries of both layouts into one clean, date-partitioned table.

    With ``target`` the load continues the table stored there: rows it already
    holds are not added again.  Without one it starts a new table.
    """
    t = FleetTables(spark, base)
    return I.ingest_sessions(spark, t.path("sessions"), target or run_folder(spark, "sessions"))


def ingest_statements(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load statement statistics into a clean, date-partitioned table, continuing ``target`` if given."""
    t = FleetTables(spark, base)
    return I.ingest_statements(spark, t.path("statements"), target or run_folder(spark, "statements"))


def ingest_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Flatten the catalog dumps into flat tables; returns the classes table."""
    t = FleetTables(spark, base)
    flat_tables = I.ingest_catalog(spark, t.path("db_catalog"), run_folder(spark, "catalog"))
    cols = ["instance_id", "snapshot_ts", "dbname", "oid", "relname", "relnamespace", "relkind", "relowner", "reltablespace", "reltoastrelid", "reloptions"]
    return flat_tables["classes"].select(*cols)


def snapshot_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Delivery report per snapshot; also stores the deduplicated tables and the incomplete snapshots."""
    t = FleetTables(spark, base)
    folder = run_folder(spark, "completeness")
    I.write_clean_snapshot_tables(spark, t, folder)
    report = I.snapshot_completeness(t)
    report.write.mode("overwrite").parquet(f"{folder}/report")
    stored = spark.read.parquet(f"{folder}/report")
    I.incomplete_snapshots(stored).write.mode("overwrite").parquet(f"{folder}/incomplete")
    return stored


def load_registry(spark: SparkSession, base: str) -> DataFrame:
    """Validated metric definitions with the reason for each rejection."""
    return R.load_registry(FleetTables(spark, base).raw("metric_defs"))


def register_views(spark: SparkSession, base: str) -> FleetTables:
    """Register every snapshot table as a temporary view under its own name."""
    t = FleetTables(spark, base)
    for name in ["instance_state", "sessions", "lock_entries", "database_stats", "bgwriter", "replica_status", "statements", "server_catalog", "settings", "db_catalog", "metric_defs"]:
        t.raw(name).createOrReplaceTempView(name)
    return t


def custom_metric_feed(spark: SparkSession, base: str, groups: tuple[str, ...] | str = DEFAULT_METRIC_GROUPS) -> DataFrame:
    """Run the valid user metrics of the given groups over the snapshot tables."""
    t = register_views(spark, base)
    registry = t.raw("metric_defs")
    groups = (groups,) if isinstance(groups, str) else groups
    out = None
    for g in groups:
        part = R.custom_metrics(spark, registry, g)
        out = part if out is None else out.unionByName(part)
    return out


def write_metric_history(spark: SparkSession, base: str, rewrite_day: str = "2026-11-03") -> DataFrame:
    """Store the feed by snapshot date, then recompute and rewrite one day.

    The rewrite replaces only that day's partition; the result read back
    holds every feed row exactly once.
    """
    t = FleetTables(spark, base)
    path = run_folder(spark, "feed_history")
    H.write_feed_history(feed.activity_feed(t), path)
    again = FleetTables(spark, Period.day(base, dt.date.fromisoformat(rewrite_day)))
    H.write_feed_history(feed.activity_feed(again), path)
    return H.read_feed_history(spark, path)


def _days(df: DataFrame, column: str = "snapshot_ts") -> list:
    """The distinct UTC days of a table (a short list) in time order."""
    return [r[0] for r in df.select(utc_day(column).alias("d")).distinct().orderBy("d").collect()]


ROLLUP_RUN = "arrival_date"  # by which runs of the metric roll-ups store their hours


def roll_up_arrivals(spark: SparkSession, base: str | Period, table: str, day: dt.date) -> None:
    """Add the snapshots that arrived on one UTC day to the stored metric summaries.

    Each hour of a server that the day's arrivals fall into is summarized
    whole, from everything that had arrived by the end of that day, and takes
    the place of what earlier runs stored for it.  A run writes only its own
    folder, always with the same rows, so running a day again or after a
    failure changes nothing.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    tables = FleetTables(spark, base)
    arrived = tables.raw("instance_state").where(F.col("ingest_ts") < F.lit(start + dt.timedelta(days=1)))
    hours = arrived.where(F.col("ingest_ts") >= F.lit(start)).select("instance_id", utc_hour("snapshot_ts").alias("_hour")).distinct()
    first, last = hours.agg(F.min("_hour"), F.max("_hour")).first()
    if first is None:
        return
    tables = tables.between(first.astimezone(dt.timezone.utc), last.astimezone(dt.timezone.utc) + dt.timedelta(hours=1))
    touched = arrived.withColumn("_hour", utc_hour("snapshot_ts")).join(hours, ["instance_id", "_hour"], "left_semi").drop("_hour")
    tables.frames["instance_state"] = touched
    rollups.summarize_hours(tables).write.mode("overwrite").parquet(f"{table}/{ROLLUP_RUN}={day}")


def read_rollups(spark: SparkSession, table: str) -> DataFrame:
    """Hourly and daily summaries of every metric, as the stored runs leave them."""
    return rollups.combine_hours(spark.read.parquet(table), ROLLUP_RUN)


def metric_rollups(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Hourly and daily summaries of every health metric, loaded one day of arrivals at a time.

    With ``table`` the load continues the summaries stored there.
    """
    table = table or run_folder(spark, "metric_rollups")
    for day in _days(FleetTables(spark, base).raw("instance_state"), "ingest_ts"):
        roll_up_arrivals(spark, base, table, day)
    return read_rollups(spark, table)


def statement_current(spark: SparkSession, base: str, newest_first: bool = True) -> DataFrame:
    """Latest counters per statement, upserted one day of snapshots at a time.

    Days are merged newest first by default, so older batches arrive after
    newer ones and must not replace them.
    """
    stmts = FleetTables(spark, base).raw("statements")
    folder = run_folder(spark, "statement_current")
    current = None
    days = _days(stmts)
    for i, day in enumerate(reversed(days) if newest_first else days):
        batch = FleetTables(spark, Period.day(base, day)).raw("statements")
        merged = H.merge_statement_current(current, batch)
        merged.write.mode("overwrite").parquet(f"{folder}/v{i:05d}")
        current = spark.read.parquet(f"{folder}/v{i:05d}")
    cols = ["instance_id", "userid", "dbid", "queryid", "snapshot_ts", "first_seen", "query", "calls", "total_time", "blk_read_time", "blk_write_time"]
    return current.select(*cols)


def settings_history(spark: SparkSession, base: str) -> DataFrame:
    """Slowly changing parameter history, merged one day of snapshots at a time."""
    settings = FleetTables(spark, base).raw("settings")
    folder = run_folder(spark, "settings_history")
    hist = None
    for i, day in enumerate(_days(settings)):
        batch = FleetTables(spark, Period.day(base, day)).raw("settings")
        merged = H.merge_settings_history(hist, batch)
        merged.write.mode("overwrite").parquet(f"{folder}/v{i:05d}")
        hist = spark.read.parquet(f"{folder}/v{i:05d}")
    return hist


def catalog_history(spark: SparkSession, base: str) -> DataFrame:
    """Slowly changing relation history per database, merged one day of dumps at a time."""
    dumps = FleetTables(spark, base).raw("db_catalog")
    folder = run_folder(spark, "catalog_history")
    hist, merged_dumps = None, None
    for i, day in enumerate(_days(dumps)):
        batch = FleetTables(spark, Period.day(base, day)).raw("db_catalog")
        new_hist, new_dumps = H.merge_catalog_history(hist, merged_dumps, batch)
        new_hist.write.mode("overwrite").parquet(f"{folder}/v{i:05d}/history")
        new_dumps.write.mode("overwrite").parquet(f"{folder}/v{i:05d}/dumps")
        hist = spark.read.parquet(f"{folder}/v{i:05d}/history")
        merged_dumps = spark.read.parquet(f"{folder}/v{i:05d}/dumps")
    cols = ["instance_id", "dbname", "oid", "valid_from", "valid_to", "relname", "relkind", "relnamespace", "relowner", "is_current"]
    return hist.select(*cols)
