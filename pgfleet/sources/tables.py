"""Readers for the snapshot tables.

``FleetTables`` opens each table of a snapshot folder with its declared
schema and hands out two forms of it:

* ``raw(name)``: the rows exactly as delivered;
* ``clean(name)``: repeated deliveries removed and the two session layouts
  unified.

Copies are dropped with Spark's deduplication, which first removes copies
inside each input partition (map-side) and then shuffles on the row
identity.  A snapshot delivered many times is therefore collapsed before
the exchange and its rows are spread by their identity (for sessions, by
pid), so even a group of copies holding a large share of all rows never
lands in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pgfleet.functions.expressions import utc_day
from pgfleet.schemas import IDENTITY, K, TABLES

DATE_COL = "snapshot_date"  # by which ingestion partitions its tables


def utc(moment: dt.datetime) -> dt.datetime:
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment


@dataclass(frozen=True)
class Period:
    """A folder of snapshot tables, cut down to snapshots from ``start`` to before ``end``.

    Every job takes one in place of the folder.  Moments without a time zone
    are UTC.
    """

    folder: str
    start: dt.datetime
    end: dt.datetime

    @classmethod
    def day(cls, base: str | Period, day: dt.date) -> Period:
        """One UTC day of a folder, or what a period holds of it."""
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        if isinstance(base, Period):
            return cls(base.folder, max(start, utc(base.start)), min(end, utc(base.end)))
        return cls(base, start, end)

    def rows(self, table: DataFrame) -> DataFrame:
        """The table's rows of this period; a range that reaches the scan, and whole date partitions if it has them."""
        start, end = F.lit(utc(self.start)), F.lit(utc(self.end))
        if DATE_COL in table.columns:
            table = table.where(F.col(DATE_COL).between(utc_day(start), utc_day(end)))
        return table.where((F.col("snapshot_ts") >= start) & (F.col("snapshot_ts") < end))


def read_table(spark: SparkSession, path: str, name: str, period: Period | None = None) -> DataFrame:
    """Read one table (a Parquet file or folder) with its declared schema, all of it or one period."""
    table = spark.read.schema(TABLES[name]).parquet(path)
    columns = [c for c in table.columns if c != DATE_COL]
    if period and "snapshot_ts" in columns:
        table = period.rows(table)
    return table.select(*columns)


def unify_session_layout(sessions: DataFrame) -> DataFrame:
    """Map the 9.5 layout onto the 9.6 one.

    A 9.5 row with ``waiting = true`` becomes ``wait_event_type = 'Lock'`` and
    a NULL ``wait_event``; every other row keeps its wait columns.  The
    ``waiting`` column is dropped.
    """
    waiting = F.col("waiting") == F.lit(True)
    cols = []
    for c in sessions.columns:
        if c == "waiting":
            continue
        if c == "wait_event_type":
            cols.append(F.when(waiting, F.lit("Lock")).otherwise(F.col(c)).alias(c))
        elif c == "wait_event":
            cols.append(F.when(waiting, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return sessions.select(*cols)


def drop_copies(df: DataFrame, identity: list[str] | None, cluster_by: list[str] | None = None) -> DataFrame:
    """Keep one row of each group of copies.

    ``identity`` names the columns that identify a row (rows equal on them are
    copies); ``None`` compares every column.  ``cluster_by`` hash-partitions
    the rows on those columns first, which saves an exchange when the next
    operator is keyed by them but sends every copy of a key to one task; use
    it only for keys with a proven bound.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    if identity is None:
        return df.dropDuplicates()
    return df.dropDuplicates(identity)


class FleetTables:
    """The snapshot tables of one folder, read lazily with declared schemas.

    ``base`` is a folder holding ``<table>.parquet`` for each table.  Ready
    DataFrames can be supplied through ``frames`` instead (for streams, tests
    or other sources); they take precedence over files.  With a ``Period`` as
    ``base``, only its snapshots are read.
    """

    def __init__(self, spark: SparkSession, base: str | Period | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.period = base if isinstance(base, Period) else None
        folder = base.folder if isinstance(base, Period) else base
        self.base = folder.rstrip("/") if folder else None
        self.frames = dict(frames or {})
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def fresh(self) -> FleetTables:
        """The same tables without readers made so far.

        A reader lists its files once.  Long-running streams take fresh ones
        for every micro-batch, to see what was delivered since.
        """
        return FleetTables(self.spark, self.period or self.base, self.frames)

    def between(self, start: dt.datetime, end: dt.datetime) -> FleetTables:
        """The tables' snapshots from ``start`` to before ``end``; supplied frames stay as they are."""
        if self.period:
            start, end = max(utc(start), utc(self.period.start)), min(utc(end), utc(self.period.end))
        return FleetTables(self.spark, Period(self.base, start, end) if self.base else None, self.frames)

    def only(self, snapshots: DataFrame, names: Iterable[str]) -> FleetTables:
        """Tables ``names`` with nothing but the given snapshots (rows of K), cut before any other work."""
        return FleetTables(self.spark, frames={n: self.raw(n).join(snapshots.select(*K), K, "left_semi") for n in names})

    def path(self, name: str) -> str:
        if self.base is None:
            raise ValueError(f"no folder given and no frame supplied for table {name!r}")
        return f"{self.base}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        key = ("raw", name)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.path(name), name, self.period)
        return self._cache[key]

    def clean(self, name: str) -> DataFrame:
        """Rows with repeated deliveries removed; sessions in one layout."""
        key = ("clean", name)
        if key not in self._cache:
            df = self.raw(name)
            if name == "sessions":
                df = unify_session_layout(df)
            df = drop_copies(df, IDENTITY[name])
            self._cache[key] = df
        return self._cache[key]

    def snapshots(self) -> DataFrame:
        """Distinct instance_state rows: one per complete snapshot."""
        return self.clean("instance_state")
