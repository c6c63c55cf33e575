"""Jobs over a part of the stored time, and reports as SQL views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pgfleet.functions.expressions import utc_day
from pgfleet.operators import feed as feed_operators
from pgfleet.plans import activity, views
from pgfleet.sources.storage import run_folder
from pgfleet.sources.tables import FleetTables, Period

DAY = dt.date(2026, 11, 3)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_period_equals_the_filtered_report(spark, sf0001):
    start, end = dt.datetime(2026, 11, 2, 6), dt.datetime(2026, 11, 3, 18)
    part = activity.connection_summary(spark, Period(sf0001, start, end))
    whole = activity.connection_summary(spark, sf0001).where("snapshot_ts >= timestamp'2026-11-02 06:00:00Z' and snapshot_ts < timestamp'2026-11-03 18:00:00Z'")
    rows = sorted(map(str, part.collect()))
    assert rows == sorted(map(str, whole.collect())) and rows


def test_a_period_reaches_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # plans show filters whole
    found = plan(FleetTables(spark, Period.day(sf0001, DAY)).raw("sessions"))
    assert "GreaterThanOrEqual(snapshot_ts" in found and "LessThan(snapshot_ts" in found


def test_a_period_prunes_date_partitions(spark, sf0001):
    base = run_folder(spark, "partitioned")
    rows = spark.read.parquet(f"{sf0001}/bgwriter.parquet")
    rows.withColumn("snapshot_date", utc_day("snapshot_ts")).write.partitionBy("snapshot_date").parquet(f"{base}/bgwriter.parquet")
    found = FleetTables(spark, Period.day(base, DAY)).raw("bgwriter")
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan(found)
    assert found.columns == FleetTables(spark, sf0001).raw("bgwriter").columns
    assert found.count() == rows.where(utc_day("snapshot_ts") == F.lit(DAY)).count() > 0


def test_a_day_of_a_period_stays_inside_it(sf0001):
    noon = dt.datetime(2026, 11, 3, 12, tzinfo=dt.timezone.utc)
    assert Period.day(Period(sf0001, noon, noon + dt.timedelta(days=3)), DAY) == Period(sf0001, noon, noon + dt.timedelta(hours=12))


def test_reports_as_views(spark, sf0001):
    assert len(views.register_reports(spark, sf0001)) == 20
    assert spark.sql("select count(*) from connection_summary").first()[0] == activity.connection_summary(spark, sf0001).count()


def test_ordered_feed(spark, sf0001):
    rows = feed_operators.activity_feed(FleetTables(spark, Period.day(sf0001, DAY)), ordered=True).collect()
    keys = [(r["instance_id"], r["snapshot_ts"], r["stat_name"]) for r in rows]
    assert keys == sorted(keys) and keys
