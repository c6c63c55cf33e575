"""Summaries of the health feed over hours, days and chosen periods.

The summaries of an hour hold what is needed to combine them: the number,
extremes and total of a metric's values and, for cumulative counters, the
increase inside the hour and the first and last value.  The increase from one
hour to the next follows from the last value of the one and the first of the
other.  So hours can be computed apart from each other, and an hour that is
computed again for a late snapshot also mends the increase after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.functions.expressions import US_PER_DAY, US_PER_HOUR, seconds_between, utc_hour
from pgfleet.operators.counters import counter_deltas_detail, counter_points
from pgfleet.operators.feed import COUNTER_METRICS, activity_feed
from pgfleet.sources.tables import FleetTables

SERIES = ["instance_id", "stat_name"]


def increase(before: str, now: str) -> Column:
    """What a counter gained between two values; NULL after a reset or if one is unknown."""
    return F.when(F.col(now) >= F.col(before), F.col(now) - F.col(before))


def summarize_hours(tables: FleetTables) -> DataFrame:
    """One row per server, metric and UTC hour that can be combined with other hours."""
    in_hour = Window.partitionBy(*SERIES, "hour").orderBy("snapshot_ts")
    counter = F.col("stat_name").isin(*COUNTER_METRICS)
    rows = activity_feed(tables).withColumn("hour", utc_hour("snapshot_ts")).select(
        "*",
        F.lag("stat_value").over(in_hour).alias("before"),
        (counter & F.lag(F.lit(1)).over(in_hour).isNull()).alias("is_first"),
        (counter & F.lead(F.lit(1)).over(in_hour).isNull()).alias("is_last"),
    )
    return rows.groupBy(*SERIES, "hour").agg(
        F.count("stat_value").alias("points"),
        F.min("stat_value").alias("min_value"),
        F.max("stat_value").alias("max_value"),
        F.sum(F.col("stat_value").cast("decimal(20,0)")).alias("total"),
        F.sum(F.when(counter, increase("before", "stat_value"))).alias("inside"),
        F.max(F.when(F.col("is_first"), F.col("stat_value"))).alias("first_value"),
        F.max(F.when(F.col("is_last"), F.col("stat_value"))).alias("last_value"),
    )


def combine_hours(hours: DataFrame, version: str) -> DataFrame:
    """Hourly and daily summaries from the hours of all runs; the newest ``version`` of an hour counts."""
    by_time = Window.partitionBy(*SERIES).orderBy("hour", version)
    hours = hours.withColumn("_next", F.lead("hour").over(by_time)).filter(F.col("_next").isNull() | (F.col("_next") != F.col("hour")))
    hours = hours.withColumn("_before", F.lag("last_value").over(by_time)).withColumn("_between", increase("_before", "first_value"))
    gained = F.when(F.coalesce("inside", "_between").isNotNull(), F.coalesce("inside", F.lit(0)) + F.coalesce("_between", F.lit(0)))
    us = F.unix_micros("hour")
    day = F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_DAY)))
    periods = F.explode(F.array(F.struct(F.lit("hour").alias("grain"), F.col("hour").alias("period_start")), F.struct(F.lit("day").alias("grain"), day.alias("period_start"))))
    combined = hours.select("*", gained.alias("gained"), periods.alias("_p")).groupBy(*SERIES, "_p.grain", "_p.period_start").agg(
        F.sum("points").alias("points"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
        F.sum("gained").alias("increase"),
    )
    average = F.when(F.col("points") > F.lit(0), F.col("total").cast("double") / F.col("points"))
    return combined.select(*SERIES, "grain", "period_start", "points", "min_value", "max_value", average.alias("avg_value"), "increase")


def period_values(tables: FleetTables) -> DataFrame:
    """One value per server and metric over all snapshots of ``tables``.

    Counters give their increase per second, over the intervals for which it
    is known; other metrics the mean of their values.
    """
    known = F.col("delta").isNotNull()
    rates = counter_deltas_detail(tables).groupBy(*SERIES).agg(
        (F.sum("delta").cast("double") / F.sum(F.when(known, F.col("seconds")))).alias("value")
    )
    others = activity_feed(tables).filter(~F.col("stat_name").isin(*COUNTER_METRICS))
    return rates.unionByName(others.groupBy(*SERIES).agg(F.avg("stat_value").alias("value")))


def compare_periods(period: FleetTables, baseline: FleetTables) -> DataFrame:
    """Every metric of every server found in either period: both values and their ratio."""
    both = period_values(period).withColumnRenamed("value", "period_value").join(
        period_values(baseline).withColumnRenamed("value", "baseline_value"), SERIES, "full"
    )
    ratio = F.when(F.col("baseline_value") != F.lit(0), F.col("period_value") / F.col("baseline_value"))
    return both.select(*SERIES, "period_value", "baseline_value", ratio.alias("ratio"))


def hours_around(changes: DataFrame, hours: int) -> DataFrame:
    """Two periods per change: the hours up to ``previous_ts`` and the hours from ``changed_ts`` on."""
    span = F.make_dt_interval(hours=F.lit(hours))
    before = F.struct(F.lit("before").alias("side"), (F.col("previous_ts") - span).alias("start_ts"), F.col("previous_ts").alias("end_ts"))
    after = F.struct(F.lit("after").alias("side"), F.col("changed_ts").alias("start_ts"), (F.col("changed_ts") + span).alias("end_ts"))
    return changes.select("instance_id", "changed_ts", F.explode(F.array(before, after)).alias("_p")).select("instance_id", "changed_ts", "_p.*")


def in_periods(rows: DataFrame, periods: DataFrame, hours: int) -> DataFrame:
    """Each row once per period of its server that holds its snapshot.

    Time is cut into slots of ``hours``.  A period of that length touches two
    of them at most, so rows meet the periods nearby and not all of a server's.
    """

    def slot(us: Column) -> Column:
        return F.floor(us / F.lit(hours * US_PER_HOUR))

    slots = F.sequence(slot(F.unix_micros("start_ts")), slot(F.unix_micros("end_ts") - F.lit(1)))
    inside = (F.col("snapshot_ts") >= F.col("start_ts")) & (F.col("snapshot_ts") < F.col("end_ts"))
    placed = rows.withColumn("_slot", slot(F.unix_micros("snapshot_ts")))
    return placed.join(periods.withColumn("_slot", F.explode(slots)), ["instance_id", "_slot"]).filter(inside).drop("_slot")


def change_impact(tables: FleetTables, changes: DataFrame, periods: DataFrame, hours: int) -> DataFrame:
    """Every metric of a server in the periods before and after each of its ``changes``.

    ``tables`` must hold all snapshots of the ``periods`` and need hold no
    others.  The values are those of ``period_values``: a counter's increase
    counts where both of its snapshots lie in the period.
    """
    counters = counter_points(tables).select(
        *SERIES,
        "snapshot_ts",
        F.col("prev_ts").alias("since"),
        increase("prev_value", "value").cast("double").alias("amount"),
        seconds_between("prev_ts", "snapshot_ts").alias("weight"),
    )
    others = activity_feed(tables).filter(~F.col("stat_name").isin(*COUNTER_METRICS)).select(
        *SERIES, "snapshot_ts", F.col("snapshot_ts").alias("since"), F.col("stat_value").cast("double").alias("amount"), F.lit(1.0).alias("weight")
    )
    rows = in_periods(counters.unionByName(others), periods, hours)
    counts = (F.col("since") >= F.col("start_ts")) & F.col("amount").isNotNull()

    def value(side: str) -> Column:
        counted = counts & (F.col("side") == F.lit(side))
        return (F.sum(F.when(counted, F.col("amount"))) / F.sum(F.when(counted, F.col("weight")))).alias(f"{side}_value")

    found = rows.groupBy("instance_id", "changed_ts", "stat_name").agg(value("before"), value("after"))
    ratio = F.when(F.col("before_value") != F.lit(0), F.col("after_value") / F.col("before_value"))
    return found.join(changes, ["instance_id", "changed_ts"]).select(
        "instance_id", "changed_ts", "previous_ts", "parameters", "stat_name", "before_value", "after_value", ratio.alias("ratio")
    )
