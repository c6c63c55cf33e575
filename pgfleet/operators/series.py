"""Ordered operations on per-server time series that do not put a whole
series into one task.

A window partitioned by server alone would hand one server's entire
history to one task.  Here every window is partitioned by (series, UTC
day), so a task holds at most one day of one series.  What crosses a day
boundary (the previous point, a running count) is carried by a second,
tiny window over one row per (series, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import utc_day

BUCKET = "_day"


def previous_points(df: DataFrame, series: list[str], order: str, points: dict[str, Column]) -> DataFrame:
    """For each named point column, the latest earlier non-NULL point of the same series.

    ``points`` maps an output name to a column holding a point (typically a
    struct of value and time) or NULL where the row is not a point of that
    column.  Adds ``<name>__prev`` for each, the point of the nearest
    earlier row (by ``order``) of the same series where it is non-NULL.
    """
    d = df.withColumn(BUCKET, utc_day(order))
    d = d.select("*", *[c.alias(f"{n}__pt") for n, c in points.items()])
    in_day = Window.partitionBy(*series, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.last(f"{n}__pt", ignorenulls=True).over(in_day).alias(f"{n}__local") for n in points])
    last_of_day = d.groupBy(*series, BUCKET).agg(
        *[F.max_by(f"{n}__pt", F.when(F.col(f"{n}__pt").isNotNull(), F.col(order))).alias(f"{n}__last") for n in points]
    )
    before = Window.partitionBy(*series).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_day.select(*series, BUCKET, *[F.last(f"{n}__last", ignorenulls=True).over(before).alias(f"{n}__carry") for n in points])
    j = d.join(carry, series + [BUCKET], "left")
    out = j.select(*df.columns, *[F.coalesce(f"{n}__local", f"{n}__carry").alias(f"{n}__prev") for n in points])
    return out


def number_in_order(df: DataFrame, series: list[str], order: str, name: str = "_seq") -> DataFrame:
    """Number the rows of each series 1, 2, ... by ``order`` without a whole-series window.

    Rows are numbered within (series, day); each day's offset is the running
    total of the earlier days' row counts, taken over one row per day.
    """
    d = df.withColumn(BUCKET, utc_day(order))
    local = d.withColumn("_local", F.row_number().over(Window.partitionBy(*series, BUCKET).orderBy(order)))
    counts = d.groupBy(*series, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*series).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*series, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, series + [BUCKET]).withColumn(name, F.col("_local") + F.col("_offset")).drop("_local", "_offset", BUCKET)


def as_of(rows: DataFrame, points: DataFrame, series: list[str], order: str, name: str, after: bool = False) -> DataFrame:
    """``rows`` with the newest point of the same series at or before each row.

    The other columns of ``points`` arrive as a struct ``name``, which is NULL
    where the series has no such point.  With ``after`` it is the first point
    later than the row instead.  Two points of one series must not share a
    time.  Rows and points may come from different tables; they meet on one
    time line per series and UTC day.
    """
    values = [c for c in points.columns if c not in (*series, order)]
    at = rows.select(*series, order).distinct()
    line = points.select(*series, order, F.struct(*values).alias(name), F.lit(0).alias("_side")).unionByName(
        at.select(*series, order, F.lit(1).alias("_side")), allowMissingColumns=True
    )
    line = line.withColumn(BUCKET, utc_day(order))
    ordered = [F.col(order).desc(), F.col("_side").desc()] if after else [F.col(order), F.col("_side")]
    in_day = Window.partitionBy(*series, BUCKET).orderBy(*ordered)
    line = line.withColumn("_local", F.last(name, ignorenulls=True).over(in_day))
    nearest = F.min_by if after else F.max_by
    days = line.groupBy(*series, BUCKET).agg(nearest(name, F.when(F.col("_side") == F.lit(0), F.col(order))).alias("_day_point"))
    by_day = Window.partitionBy(*series).orderBy(F.col(BUCKET).desc() if after else F.col(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*series, BUCKET, F.last("_day_point", ignorenulls=True).over(by_day).alias("_carried"))
    found = line.filter(F.col("_side") == F.lit(1)).join(days, series + [BUCKET])
    return rows.join(found.select(*series, order, F.coalesce("_local", "_carried").alias(name)), series + [order], "left")


def running_max(df: DataFrame, series: list[str], order: str, value: Column, name: str, earlier_only: bool = False) -> DataFrame:
    """Add the largest ``value`` of a series up to each row.

    Rows at the same time count for each other, unless ``earlier_only`` asks
    for the rows that precede a row in some order of time.
    """
    d = df.withColumn(BUCKET, utc_day(order)).withColumn("_value", value)
    in_day = Window.partitionBy(*series, BUCKET).orderBy(order)
    if earlier_only:
        in_day = in_day.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*series).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    days = d.groupBy(*series, BUCKET).agg(F.max("_value").alias("_max"))
    days = days.select(*series, BUCKET, F.max("_max").over(before).alias("_carried"))
    d = d.withColumn("_local", F.max("_value").over(in_day)).join(days, series + [BUCKET])
    return d.withColumn(name, F.greatest("_local", "_carried")).drop("_value", "_local", "_carried", BUCKET)


def newest_rows(df: DataFrame, series: list[str]) -> DataFrame:
    """The rows of each series' newest snapshot."""
    latest = df.groupBy(*series).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return df.join(latest, [*series, "snapshot_ts"], "left_semi")
