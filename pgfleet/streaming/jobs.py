"""Structured Streaming versions of the loaders and the feed.

All streams read files as they arrive in a folder, keep their progress in
a checkpoint folder on shared storage and write idempotently, so a stopped
or failed query restarts where it stopped without losing or repeating rows.
``trigger`` is passed through to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` for a run that drains what has arrived and stops,
or ``{"processingTime": "1 minute"}`` for a continuous service).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pgfleet.functions.expressions import utc_day, wal_bytes
from pgfleet.operators import feed
from pgfleet.operators.alerts import SERIES, AlertRule, alert_points, alerts_of_days, join_alerts
from pgfleet.schemas import IDENTITY, K, TABLES
from pgfleet.sources.ingest import append_new_rows, batch_dates, read_if_exists, session_rows
from pgfleet.sources.tables import FleetTables, drop_copies, unify_session_layout

DEFAULT_TRIGGER = {"availableNow": True}


def _file_stream(spark: SparkSession, name: str, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# ------------------------------------------------------------ session ingest


def start_sessions_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Continuously load session deliveries into the clean sessions table.

    Rows that a micro-batch repeats, or that are stored already, are left out,
    so a micro-batch replayed after a failure adds nothing twice, and late
    snapshots are stored however late they arrive.
    """
    stream = _file_stream(spark, "sessions", source, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch.sparkSession, session_rows(batch), table, IDENTITY["sessions"])

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# ------------------------------------------------------------- activity feed


def companions(static: FleetTables, states: DataFrame, names: Iterable[str]) -> FleetTables:
    """Tables ``names`` as they stand now, with the snapshots of a batch of state rows only.

    Files and date partitions outside the batch's time are not read, and the
    rest is cut by semi-joins before any aggregation.  So a micro-batch costs in
    proportion to its own snapshots, however long the stored history is.
    """
    first, last = states.agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
    static = static.fresh()
    if first is not None:
        static = static.between(first.astimezone(dt.timezone.utc), last.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1))
    return static.only(states.select(*K).distinct(), names)


def feed_for_snapshots(static: FleetTables, states: DataFrame, families: Iterable[str] = feed.FAMILIES, include_replicas: bool = True) -> DataFrame:
    """The feed of the snapshots in ``states``, reading the other tables as they stand."""
    tables = companions(static, states, [n for n in feed.FEED_TABLES if n != "instance_state"])
    tables.frames["instance_state"] = states
    return feed.activity_feed(tables, families, include_replicas)


def start_activity_feed(
    spark: SparkSession,
    state_source: str,
    static: FleetTables,
    history: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Compute the feed of each snapshot when its ``instance_state`` row arrives.

    Output goes to ``history/batch_id=N/snapshot_date=D``; a replayed batch
    overwrites only its own folder.  Snapshots already present in the
    history from earlier batches (repeated deliveries of the state row) are
    skipped.
    """
    stream = _file_stream(spark, "instance_state", state_source, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        states = drop_copies(batch, K)
        done = read_if_exists(s, history)
        if done is not None:
            # Only the dates of this batch are read from the history.
            dates = batch_dates(states.withColumn("snapshot_date", utc_day("snapshot_ts")), "snapshot_date")
            earlier = done.filter(F.col("snapshot_date").isin(*dates) & (F.col("batch_id") != F.lit(batch_id)))
            states = states.join(earlier.select(*K).distinct(), K, "left_anti")
        rows = feed_for_snapshots(static, states).withColumn("snapshot_date", utc_day("snapshot_ts"))
        rows.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{history}/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_feed_stream_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.parquet(history).select("instance_id", "snapshot_ts", "stat_name", "stat_value")


# -------------------------------------------------------------------- alerts

PIECE_SCHEMA = "instance_id string, stat_name string, opened_ts timestamp, closed_ts timestamp, peak_value bigint, day date"


def start_metric_alerts(
    spark: SparkSession,
    state_source: str,
    static: FleetTables,
    table: str,
    checkpoint: str,
    rules: Iterable[AlertRule],
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep a table of alerts on health metrics up to date as snapshots arrive.

    ``table/points/batch_id=N`` holds the values of a micro-batch that can open
    or close an alert, and ``table/alerts`` the alerts, cut at UTC midnight.
    Each micro-batch replaces the alerts of the days that it has values for, so
    a late snapshot corrects them, a replayed batch changes nothing, and the
    cost does not grow with the history.  ``read_metric_alerts`` gives the
    alerts as a whole.
    """
    rules = list(rules)
    names = {r.stat_name for r in rules}
    families = [f for f, metrics in feed.FAMILY_METRICS.items() if names & set(metrics)]
    replicas = any(n.startswith(feed.REPLICA_PREFIX) for n in names)
    stream = _file_stream(spark, "instance_state", state_source, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        found = alert_points(feed_for_snapshots(static, drop_copies(batch, K), families, replicas), rules)
        folder = f"{table}/points/batch_id={batch_id}"
        found.write.mode("overwrite").partitionBy("day").parquet(folder)
        days = batch_dates(s.read.schema(PIECE_SCHEMA).parquet(folder), "day")
        points = s.read.schema(f"{PIECE_SCHEMA}, batch_id bigint").parquet(f"{table}/points").filter(F.col("day").isin(*days))
        # A snapshot delivered again in a later batch gives the same point again.
        pieces = join_alerts(points.drop("batch_id").distinct(), [*SERIES, "day"])
        pieces.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table}/alerts")

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_metric_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts as they stand after the last micro-batch, those over midnight in one row."""
    return alerts_of_days(spark.read.schema(PIECE_SCHEMA).parquet(f"{table}/alerts"))


# ---------------------------------------------------------- session metrics


def session_metric_stream(sessions: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Session metrics of a streaming DataFrame of session rows.

    A row that arrives (``ingest_ts``) more than ``lateness`` after its
    snapshot is dropped, so a late snapshot is left out however sparse the
    other traffic is.  One watermark on ``snapshot_ts``, shared by all
    servers and ``lateness`` behind the newest snapshot seen, bounds the
    state: repeated rows count once, and a snapshot's 17 metric rows are
    emitted (append mode) once the watermark passes it.  A row within the
    lateness bound is never behind the watermark, because no snapshot seen
    earlier can be newer than the row's arrival.
    """
    on_time = (F.col("ingest_ts") - F.col("snapshot_ts")) <= F.expr(f"INTERVAL {lateness}")
    s = unify_session_layout(sessions).filter(on_time).withWatermark("snapshot_ts", lateness)
    agg = feed.session_aggregates(s)
    return feed.stack_columns(agg, K, feed.FAMILY_METRICS["session"])


def start_session_metrics(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream session metrics into a Parquet folder (exactly once through the file sink log)."""
    rows = session_metric_stream(_file_stream(spark, "sessions", source, files_per_batch), lateness)
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# ----------------------------------------------------------- counter deltas

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("stat_name", T.StringType()),
        T.StructField("delta", T.LongType()),
        T.StructField("per_second", T.DoubleType()),
        T.StructField("is_reset", T.BooleanType()),
    ]
)
KEPT_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("ts_us", "value", "arrival")])
IDLE_EXPIRY_MS = 24 * 3600 * 1000
POINT_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("stat_name", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("value", T.LongType()),
    ]
)


def counter_points_for(states: DataFrame, static: FleetTables) -> DataFrame:
    """The 25 counter points of the snapshots in ``states`` (a batch of state rows).

    WAL points exist only for primaries.
    """
    tables = companions(static, states, ["database_stats", "bgwriter"])
    dbs, bgw = tables.clean("database_stats"), tables.clean("bgwriter")
    wide = states.join(feed.database_aggregates(dbs).drop("_numbackends"), K, "left").join(feed.bgwriter_columns(bgw), K, "left")
    wide = wide.withColumn(feed.WAL_METRIC, F.when(~F.col("is_in_recovery"), wal_bytes("current_location")))
    pts = feed.stack_columns(wide, K + ["ingest_ts", "is_in_recovery"], feed.COUNTER_METRICS, "stat_name", "value")
    pts = pts.filter(~((F.col("stat_name") == F.lit(feed.WAL_METRIC)) & F.col("is_in_recovery")))
    return pts.select("instance_id", "stat_name", "snapshot_ts", "ingest_ts", F.col("value").cast("bigint").alias("value"))


def start_counter_points(
    spark: SparkSession,
    state_source: str,
    static: FleetTables,
    points: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """First stage of the counter-delta stream: the counter points of each arriving snapshot.

    Each attempt at a micro-batch writes its points to a folder of its own, so
    that the next stage never loses files that it has planned to read.  Points
    of a replayed batch are harmless there: a point that is not newer than the
    kept one gives no row.
    """
    stream = _file_stream(spark, "instance_state", state_source, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        counter_points_for(batch, static).write.parquet(f"{points}/b{batch_id:012d}-{uuid.uuid4().hex}")

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _deltas_with_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per (instance_id, stat_name): compare each newer point with the kept one.

    Points are taken in arrival order; a point not newer than the kept point
    gives no row.  The kept point lives in the group state with its arrival
    time.  A key that nothing arrived for in a day starts again.
    """
    if state.hasTimedOut:
        state.remove()
        return
    pdf = pd.concat(list(batches), ignore_index=True)
    if pdf.empty:
        return
    pdf = pdf.sort_values(["ingest_ts", "snapshot_ts"], kind="stable")
    kept_ts, kept_v, kept_arrival = state.get if state.exists else (None, None, None)
    out = []
    for ts, v, arrived in zip(pdf["snapshot_ts"], pdf["value"], pdf["ingest_ts"]):
        ts_us = int(pd.Timestamp(ts).value // 1000)
        arrival = int(pd.Timestamp(arrived).value // 1_000_000)
        if kept_ts is not None and arrival - kept_arrival > IDLE_EXPIRY_MS:
            kept_ts, kept_v = None, None
        v = None if pd.isna(v) else int(v)
        if kept_ts is not None and ts_us <= kept_ts:
            continue
        delta, rate, reset = None, None, False
        if kept_ts is not None and v is not None and kept_v is not None:
            if v >= kept_v:
                delta = v - kept_v
                rate = delta / ((ts_us - kept_ts) / 1_000_000.0)
            else:
                reset = True
        out.append((key[0], ts, key[1], delta, rate, reset))
        kept_ts, kept_v, kept_arrival = ts_us, v, arrival
    state.update((kept_ts, kept_v, kept_arrival))
    expiry = max(kept_arrival + IDLE_EXPIRY_MS, state.getCurrentWatermarkMs() + 1)
    state.setTimeoutTimestamp(expiry)
    if out:
        res = pd.DataFrame(out, columns=[f.name for f in DELTA_SCHEMA.fields])
        res["delta"] = res["delta"].astype("Int64")
        res["per_second"] = res["per_second"].astype("float64")
        yield res


def counter_delta_stream(points: DataFrame, idle_expiry: str = "1 day") -> DataFrame:
    """Counter deltas of a point stream with per-key state across micro-batches.

    The watermark (``idle_expiry`` behind the newest arrival) drives the
    expiry of idle keys.  It follows arrival times, so a server whose
    snapshots are days behind the others' loses nothing.  An event-time timeout, unlike a
    processing-time one, lets a drain-and-stop trigger finish once the input
    is exhausted.
    """
    return points.withWatermark("ingest_ts", idle_expiry).groupBy("instance_id", "stat_name").applyInPandasWithState(
        _deltas_with_state, DELTA_SCHEMA, KEPT_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_counter_deltas(
    spark: SparkSession,
    points: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Second stage: counter deltas of the point files written by ``start_counter_points``."""
    reader = spark.readStream.schema(POINT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = counter_delta_stream(reader.parquet(f"{points}/*"))
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
