"""Loading deliveries into clean, date-partitioned tables.

A collector delivers each snapshot as files; some snapshots arrive twice or
late.  The loaders here read with declared schemas, drop repeated
deliveries, and append only rows the target table does not hold yet, so a
rerun over the same files adds nothing.  Tables are partitioned by the UTC
date of the snapshot so that readers filtering on time prune partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pgfleet.functions.expressions import utc_day
from pgfleet.operators.catalog import flat
from pgfleet.schemas import CATALOG_LISTS, IDENTITY, K, KD, TABLES
from pgfleet.sources.storage import small, stored_copy
from pgfleet.sources.tables import FleetTables, unify_session_layout

DATE_COL = "snapshot_date"

SESSION_COLUMNS = [f.name for f in TABLES["sessions"].fields if f.name != "waiting"]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    Any other trouble with the table is raised: to take it for an empty one
    would add rows twice.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def batch_dates(rows: DataFrame, column: str = DATE_COL) -> list:
    """The distinct snapshot dates of a batch: a short list, bounded by the days it spans."""
    return [r[0] for r in rows.select(column).distinct().collect()]


@contextmanager
def unsorted_partitions(spark: SparkSession, dates: int = 8) -> Iterator[None]:
    """Write date partitions side by side instead of sorting every task's rows by date first.

    Tasks with rows of more than ``dates`` dates sort the remaining ones.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, dates)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def new_rows(spark: SparkSession, rows: DataFrame, path: str, identity: list[str]) -> DataFrame:
    """One row of each identity that the table at ``path`` does not hold, with its date.

    Most snapshots arrive once.  The others are found by hashes, and only their
    rows are compared with each other and with the table; all other rows, with
    their long texts, stay where they are read.  Two keys of one hash cost a
    needless comparison and no row.  Only the date partitions present in
    ``rows`` are read from the target.
    """
    snapshot = F.xxhash64(*K).alias("_snapshot")
    rows = rows.select("*", utc_day("snapshot_ts").alias(DATE_COL), snapshot)
    counts = rows.groupBy("_snapshot", F.xxhash64(*identity).alias("_row")).count()
    repeated = counts.filter(F.col("count") > F.lit(1)).select("_snapshot")
    existing = read_if_exists(spark, path)
    if existing is not None:
        dates = batch_dates(rows)
        existing = existing.filter(F.col(DATE_COL).isin(*dates)).select("*", snapshot)
        begun = existing.select("_snapshot").distinct().join(rows.select("_snapshot").distinct(), "_snapshot")
        repeated = repeated.unionByName(begun)
    repeated = small(stored_copy(spark, repeated.distinct(), "repeated-snapshots"))
    compared = rows.join(repeated, "_snapshot", "left_semi").dropDuplicates(identity)
    if existing is not None:
        seen = existing.join(repeated, "_snapshot", "left_semi").select(DATE_COL, *identity)
        compared = compared.join(seen, [DATE_COL] + identity, "left_anti")
    return rows.join(repeated, "_snapshot", "left_anti").unionByName(compared).drop("_snapshot")


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, identity: list[str]) -> None:
    """Append one row of each identity, unless the table at ``path`` holds it already.

    So a rerun, or a retried micro-batch, writes nothing twice.
    """
    new = new_rows(spark, rows, path, identity)
    with unsorted_partitions(spark):
        new.write.mode("append").partitionBy(DATE_COL).parquet(path)


def session_rows(raw: DataFrame) -> DataFrame:
    """Session deliveries in the unified layout, copies included."""
    return unify_session_layout(raw).select(*SESSION_COLUMNS)


def ingest_sessions(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Load session deliveries (either layout) into the clean sessions table."""
    raw = spark.read.schema(TABLES["sessions"]).parquet(source)
    append_new_rows(spark, session_rows(raw), table, IDENTITY["sessions"])
    return spark.read.parquet(table).select(*SESSION_COLUMNS)


def ingest_statements(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Load statement-statistics snapshots into a clean typed table."""
    raw = spark.read.schema(TABLES["statements"]).parquet(source)
    cols = [f.name for f in TABLES["statements"].fields]
    append_new_rows(spark, raw, table, IDENTITY["statements"])
    return spark.read.parquet(table).select(*cols)


CATALOG_IDENTITY = {
    "namespaces": ["oid"],
    "classes": ["oid"],
    "table_stats": ["relid"],
    "index_stats": ["indexrelid"],
    "indexes": ["indexrelid"],
    "relation_files": ["relid", "fork"],
    "attributes": ["attrelid", "attnum"],
    "procedures": ["oid"],
    "languages": ["oid"],
}


def ingest_catalog(spark: SparkSession, source: str, folder: str) -> dict[str, DataFrame]:
    """Flatten the nested catalog dumps into one flat table per catalog list.

    Each flat row keeps the dump key (instance_id, snapshot_ts, dbname).
    Returns the flat tables read back, by list name.
    """
    dumps = spark.read.schema(TABLES["db_catalog"]).parquet(source)
    out = {}
    for name in CATALOG_LISTS:
        path = f"{folder}/{name}"
        rows = flat(dumps, name)
        append_new_rows(spark, rows, path, KD + CATALOG_IDENTITY[name])
        out[name] = spark.read.parquet(path).drop(DATE_COL)
    return out


def snapshot_completeness(tables: FleetTables) -> DataFrame:
    """Which parts of each snapshot arrived, how often and how late.

    Every table is reduced to one row per K first (map-side partial
    aggregation), the reductions are appended, and one aggregation by K
    combines them, so the report costs one exchange of small rows rather than
    a chain of outer joins.
    """
    zero, none_b = F.lit(0).cast("bigint"), F.lit(None).cast("boolean")
    none_ts = F.lit(None).cast("timestamp")

    def part(df: DataFrame, state=zero, sessions=zero, dbs=zero, bgw=none_b, repl=zero, ingest=none_ts) -> DataFrame:
        return df.select(
            *K,
            state.alias("state_rows"),
            sessions.alias("session_rows"),
            dbs.alias("database_rows"),
            bgw.alias("has_bgwriter"),
            repl.alias("replication_rows"),
            ingest.alias("ingest_ts"),
        )

    state = tables.raw("instance_state").groupBy(*K).agg(F.count(F.lit(1)).alias("n"), F.max("ingest_ts").alias("i"))
    sess = tables.raw("sessions").groupBy(*K).agg(F.countDistinct("pid").alias("n"), F.max("ingest_ts").alias("i"))
    dbs = tables.raw("database_stats").groupBy(*K).agg(F.countDistinct("datname").alias("n"))
    bgw = tables.raw("bgwriter").select(*K).distinct()
    repl = tables.raw("replica_status").distinct().groupBy(*K).agg(F.count(F.lit(1)).alias("n"))
    parts = (
        part(state, state=F.col("n"), ingest=F.col("i"))
        .unionByName(part(sess, sessions=F.col("n"), ingest=F.col("i")))
        .unionByName(part(dbs, dbs=F.col("n")))
        .unionByName(part(bgw, bgw=F.lit(True)))
        .unionByName(part(repl, repl=F.col("n")))
    )
    agg = parts.groupBy(*K).agg(
        F.sum("state_rows").cast("bigint").alias("state_rows"),
        F.sum("session_rows").cast("bigint").alias("session_rows"),
        F.sum("database_rows").cast("bigint").alias("database_rows"),
        F.coalesce(F.max("has_bgwriter"), F.lit(False)).alias("has_bgwriter"),
        F.sum("replication_rows").cast("bigint").alias("replication_rows"),
        F.max("ingest_ts").alias("_ingest"),
    )
    complete = (F.col("state_rows") > F.lit(0)) & (F.col("database_rows") > F.lit(0)) & F.col("has_bgwriter")
    delay = (F.unix_micros("_ingest") - F.unix_micros("snapshot_ts")).cast("double") / F.lit(1_000_000.0)
    return agg.select(
        *K, "state_rows", "session_rows", "database_rows", "has_bgwriter", "replication_rows", complete.alias("complete"), delay.alias("delay_s")
    )


def write_clean_snapshot_tables(spark: SparkSession, tables: FleetTables, folder: str) -> dict[str, str]:
    """Write deduplicated instance_state, database_stats, bgwriter and replica_status tables."""
    paths = {}
    for name in ["instance_state", "database_stats", "bgwriter", "replica_status"]:
        ident = IDENTITY[name] or [f.name for f in TABLES[name].fields]
        paths[name] = f"{folder}/{name}"
        append_new_rows(spark, tables.raw(name), paths[name], ident)
    return paths


def incomplete_snapshots(report: DataFrame) -> DataFrame:
    """Snapshots that lack their state row, database rows or bgwriter row."""
    return report.filter(~F.col("complete"))
