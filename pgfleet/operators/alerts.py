"""Alerts on health metrics, by rules with one level to open and one to close.

An alert opens at a value of at least ``fire`` and closes at the next value
below ``clear``.  Values in between change nothing, so only the others are kept,
as the smallest pieces of alerts: an opening without an end, or an end alone.
Neighbouring pieces join into larger ones, in any grouping.  So the pieces of a
day can be computed apart from other days, and a late value changes its own
day's pieces only.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import utc_day

SERIES = ["instance_id", "stat_name"]


class AlertRule(NamedTuple):
    stat_name: str
    fire: int
    clear: int


def alert_points(feed: DataFrame, rules: Iterable[AlertRule]) -> DataFrame:
    """The feed's values that can open or close an alert, with their UTC ``day``.

    NULL values are skipped.  Of several values of one name in a snapshot, as
    replicas of one name have them, the largest counts.
    """
    rules = list(rules)
    names = [r.stat_name for r in rules]
    if len(set(names)) < len(names) or any(r.clear > r.fire for r in rules):
        raise ValueError("each metric takes one rule, whose clear level must not exceed its fire level")

    def level(which: str):
        return F.create_map(*[F.lit(v) for r in rules for v in (r.stat_name, getattr(r, which))])[F.col("stat_name")]

    values = feed.filter(F.col("stat_name").isin(*names) & F.col("stat_value").isNotNull())
    values = values.groupBy(*SERIES, "snapshot_ts").agg(F.max("stat_value").cast("bigint").alias("stat_value"))
    opens = F.col("stat_value") >= level("fire")
    return values.filter(opens | (F.col("stat_value") < level("clear"))).select(
        *SERIES,
        utc_day("snapshot_ts").alias("day"),
        F.when(opens, F.col("snapshot_ts")).alias("opened_ts"),
        F.when(~opens, F.col("snapshot_ts")).alias("closed_ts"),
        F.when(opens, F.col("stat_value")).alias("peak_value"),
    )


def join_alerts(pieces: DataFrame, series: list[str]) -> DataFrame:
    """Alerts, or larger pieces of them, from the pieces of each ``series``.

    An opening continues the piece before it if that has no end yet.  Ends that
    come before any opening stay as one piece without an opening.
    """
    by_time = Window.partitionBy(*series).orderBy(F.coalesce("opened_ts", "closed_ts"))
    still_open = F.lag(F.col("opened_ts").isNotNull() & F.col("closed_ts").isNull(), 1, False).over(by_time)
    p = pieces.withColumn("_new", (F.col("opened_ts").isNotNull() & ~still_open).cast("int"))
    p = p.withColumn("_alert", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return p.groupBy(*series, "_alert").agg(
        F.min("opened_ts").alias("opened_ts"), F.min("closed_ts").alias("closed_ts"), F.max("peak_value").alias("peak_value")
    ).drop("_alert")


def alerts_of_days(days: DataFrame) -> DataFrame:
    """Whole alerts from the joined pieces of each day."""
    return join_alerts(days, SERIES).filter(F.col("opened_ts").isNotNull())
