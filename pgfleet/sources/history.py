"""Stored histories: the metric feed, latest statement counters and
slowly changing histories of parameters and relations.

Every writer is idempotent.  The feed history is partitioned by snapshot
date and rewritten with dynamic partition overwrite, so rewriting a period
replaces exactly its partitions.  The merged tables (statement counters,
parameter and relation histories) are written as a new version folder per
merge; a merge reads the previous version and the batch and never writes to
the folder it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import utc_day
from pgfleet.operators.catalog import flat
from pgfleet.operators.statements import STATEMENT

DATE_COL = "snapshot_date"


# ---------------------------------------------------------------- feed history


def write_feed_history(feed: DataFrame, path: str) -> None:
    """Write feed rows partitioned by snapshot date, replacing only those dates."""
    (
        feed.withColumn(DATE_COL, utc_day("snapshot_ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COL)
        .parquet(path)
    )


def read_feed_history(spark: SparkSession, path: str) -> DataFrame:
    h = spark.read.parquet(path)
    return h.select("instance_id", "snapshot_ts", "stat_name", "stat_value", F.col(DATE_COL).cast("date").alias(DATE_COL))


# ---------------------------------------------------------- statement counters

STATEMENT_VALUES = ["query", "calls", "total_time", "blk_read_time", "blk_write_time"]


def merge_statement_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of statement rows into the latest-counters table.

    A statement keeps the row with the largest snapshot_ts seen so far (an
    older batch arriving later never replaces it) and the smallest
    snapshot_ts as ``first_seen``.  Merging the same batch twice changes
    nothing.
    """
    rows = batch.select(*STATEMENT, "snapshot_ts", F.col("snapshot_ts").alias("first_seen"), *STATEMENT_VALUES)
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    latest = F.max_by(F.struct("snapshot_ts", *STATEMENT_VALUES), "snapshot_ts")
    return rows.groupBy(*STATEMENT).agg(latest.alias("_r"), F.min("first_seen").alias("first_seen")).select(
        *STATEMENT, "_r.snapshot_ts", "first_seen", *[f"_r.{c}" for c in STATEMENT_VALUES]
    )


# ---------------------------------------------------------- parameter history

SETTING_KEY = ["instance_id", "name"]
SETTING_ATTRS = ["setting", "reset_val", "source"]


def _changed(attrs: list[str], w: Window) -> Column:
    """True where any attribute differs (null-safe) from the previous row, or on the first row."""
    diff = None
    for a in attrs:
        d = ~F.col(a).eqNullSafe(F.lag(a).over(w))
        diff = d if diff is None else (diff | d)
    return F.lag(F.lit(1)).over(w).isNull() | diff


def settings_runs(points: DataFrame) -> DataFrame:
    """Runs of equal (setting, reset_val, source) per (instance_id, name).

    ``points`` holds key, ``snapshot_ts``, the attributes and ``orig_from``
    (the start of a run carried over from a stored history, else NULL).
    """
    w = Window.partitionBy(*SETTING_KEY).orderBy("snapshot_ts")
    p = points.withColumn("_new", _changed(SETTING_ATTRS, w).cast("int"))
    p = p.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = p.groupBy(*SETTING_KEY, "_run").agg(
        F.min(F.coalesce("orig_from", "snapshot_ts")).alias("valid_from"),
        F.max("snapshot_ts").alias("last_seen"),
        *[F.first(a).alias(a) for a in SETTING_ATTRS],
    )
    wr = Window.partitionBy(*SETTING_KEY).orderBy("valid_from")
    runs = runs.withColumn("valid_to", F.lead("valid_from").over(wr))
    return runs.select(*SETTING_KEY, "valid_from", "valid_to", "last_seen", *SETTING_ATTRS, F.col("valid_to").isNull().alias("is_current"))


def merge_settings_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of settings rows (in time order after the history) into the history.

    The open run of each parameter is re-expanded to its first and last
    point and re-run together with the batch; closed runs are kept as they
    are.  Batch rows not newer than a parameter's last point were merged
    before and are skipped, so rerunning a batch changes nothing.
    """
    pts = batch.select(*SETTING_KEY, "snapshot_ts", *SETTING_ATTRS, F.lit(None).cast("timestamp").alias("orig_from"))
    if history is None:
        return settings_runs(pts)
    seen = history.groupBy(*SETTING_KEY).agg(F.max("last_seen").alias("_seen"))
    pts = pts.join(seen, SETTING_KEY, "left").filter(F.col("_seen").isNull() | (F.col("snapshot_ts") > F.col("_seen"))).drop("_seen")
    open_runs = history.filter(F.col("valid_to").isNull())
    carried = open_runs.select(*SETTING_KEY, F.col("last_seen").alias("snapshot_ts"), *SETTING_ATTRS, F.col("valid_from").alias("orig_from"))
    touched = pts.select(*SETTING_KEY).distinct()
    carried = carried.join(touched, SETTING_KEY, "left_semi")
    rerun = settings_runs(carried.unionByName(pts))
    kept = history.join(touched, SETTING_KEY, "left_anti").unionByName(
        history.filter(F.col("valid_to").isNotNull()).join(touched, SETTING_KEY, "left_semi")
    )
    # Closed runs of touched keys keep their row; their successor run keeps its start.
    return kept.unionByName(rerun.select(*kept.columns))


# ----------------------------------------------------------- relation history

CATALOG_KEY = ["instance_id", "dbname", "oid"]
CLASS_ATTRS = ["relname", "relkind", "relnamespace", "relowner"]


def catalog_runs(points: DataFrame, dumps: DataFrame) -> DataFrame:
    """Runs of consecutive dumps with equal class attributes per (instance_id, dbname, oid).

    ``dumps`` lists (instance_id, dbname, snapshot_ts) of every dump in the
    sequence; a dump without the oid ends its run.  ``points`` holds the
    class rows (plus ``orig_from`` for runs carried over from a history).
    """
    w_d = Window.partitionBy("instance_id", "dbname").orderBy("snapshot_ts")
    seq = dumps.select("instance_id", "dbname", "snapshot_ts").distinct().withColumn("_no", F.row_number().over(w_d))
    p = points.join(seq, ["instance_id", "dbname", "snapshot_ts"])
    w = Window.partitionBy(*CATALOG_KEY).orderBy("_no")
    gap = F.coalesce(F.col("_no") - F.lag("_no").over(w) != F.lit(1), F.lit(True))
    p = p.withColumn("_new", (_changed(CLASS_ATTRS, w) | gap).cast("int"))
    p = p.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = p.groupBy(*CATALOG_KEY, "_run").agg(
        F.min(F.coalesce("orig_from", "snapshot_ts")).alias("valid_from"),
        F.max("_no").alias("_last"),
        *[F.first(a).alias(a) for a in CLASS_ATTRS],
    )
    nxt = seq.select("instance_id", "dbname", (F.col("_no") - F.lit(1)).alias("_last"), F.col("snapshot_ts").alias("valid_to"))
    runs = runs.join(nxt, ["instance_id", "dbname", "_last"], "left")
    return runs.select(*CATALOG_KEY, "valid_from", "valid_to", *CLASS_ATTRS, F.col("valid_to").isNull().alias("is_current"))


def merge_catalog_history(history: DataFrame | None, merged_dumps: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of catalog dumps (in time order after the history).

    Open versions are exactly the classes of each database's last merged
    dump; they are carried into the batch as a pseudo-dump at that time with
    their original start, and the runs are recomputed over it and the new
    dumps.  Returns the new history and the new list of merged dumps.  Dumps
    not newer than the last merged dump of their database are skipped.
    """
    b_dumps = batch.select("instance_id", "dbname", "snapshot_ts").distinct()
    if merged_dumps is not None:
        last = merged_dumps.groupBy("instance_id", "dbname").agg(F.max("snapshot_ts").alias("_last_ts"))
        b_dumps = b_dumps.join(last, ["instance_id", "dbname"], "left").filter(
            F.col("_last_ts").isNull() | (F.col("snapshot_ts") > F.col("_last_ts"))
        ).drop("_last_ts")
        batch = batch.join(b_dumps, ["instance_id", "dbname", "snapshot_ts"], "left_semi")
    classes = flat(batch, "classes").select(
        "instance_id", "dbname", "snapshot_ts", "oid", *CLASS_ATTRS, F.lit(None).cast("timestamp").alias("orig_from")
    )
    if history is None or merged_dumps is None:
        return catalog_runs(classes, b_dumps), b_dumps
    last = merged_dumps.groupBy("instance_id", "dbname").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    touched = b_dumps.select("instance_id", "dbname").distinct()
    last = last.join(touched, ["instance_id", "dbname"], "left_semi")
    open_v = history.filter(F.col("valid_to").isNull()).join(touched, ["instance_id", "dbname"], "left_semi")
    carried = open_v.join(last, ["instance_id", "dbname"]).select(
        "instance_id", "dbname", "snapshot_ts", "oid", *CLASS_ATTRS, F.col("valid_from").alias("orig_from")
    )
    rerun = catalog_runs(carried.unionByName(classes), last.unionByName(b_dumps))
    kept = history.join(touched, ["instance_id", "dbname"], "left_anti").unionByName(
        history.filter(F.col("valid_to").isNotNull()).join(touched, ["instance_id", "dbname"], "left_semi")
    )
    return kept.unionByName(rerun.select(*kept.columns)), merged_dumps.unionByName(b_dumps)
