"""Jobs that go on from what is stored, and values at the edges of their ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pgfleet.functions.expressions import display_setting
from pgfleet.operators.locks import transitive_reach
from pgfleet.plans import feed, storage
from pgfleet.sources.ingest import read_if_exists
from pgfleet.sources.registry import MetricQueryError, run_definition
from pgfleet.sources.storage import run_folder
from pgfleet.sources.tables import FleetTables

TS = dt.datetime(2026, 11, 2)


def test_loading_sessions_twice_adds_nothing(spark, sf0001):
    target = run_folder(spark, "sessions")
    first = storage.ingest_sessions(spark, sf0001, target).count()
    assert storage.ingest_sessions(spark, sf0001, target).count() == first > 0


def test_rerunning_the_feed_replaces_its_history(spark, sf0001):
    history = run_folder(spark, "feed")
    first = feed.activity_feed(spark, sf0001, history).count()
    assert feed.activity_feed(spark, sf0001, history).count() == first > 0


def test_fresh_readers_see_later_files(spark, sf0001):
    base = run_folder(spark, "tables")
    rows = spark.read.parquet(f"{sf0001}/bgwriter.parquet").limit(5)
    rows.write.parquet(f"{base}/bgwriter.parquet")
    tables = FleetTables(spark, base)
    assert tables.raw("bgwriter").count() == 5
    rows.write.mode("append").parquet(f"{base}/bgwriter.parquet")
    assert tables.fresh().raw("bgwriter").count() == 10


def test_long_settings_are_converted(spark):
    rows = spark.createDataFrame([("1024000000000000", "kB"), ("16384", "8kB"), ("-1", "kB")], "setting string, unit string")
    assert [r[0] for r in rows.select(display_setting("setting", "unit")).collect()] == ["976562500GB", "128MB", "-1"]


def test_chains_are_followed_to_their_end(spark):
    edges = spark.createDataFrame([("a", TS, i, i + 1) for i in range(8)], "instance_id string, snapshot_ts timestamp, src int, dst int")
    assert transitive_reach(spark, edges).where("src = 0").count() == 8


def test_metric_queries_with_comments_and_repeated_names(spark):
    assert run_definition(spark, "m", "SELECT 7 AS x, 8 AS x -- last").first()["stat_value"] == 7


def test_a_failing_keyed_metric_is_named(spark):
    text = "SELECT 'a' AS instance_id, timestamp'2026-11-02' AS snapshot_ts, 1 div (id - id) AS v FROM range(1)"
    with pytest.raises(MetricQueryError, match="bad_one"):
        run_definition(spark, "bad_one", text).select(F.sum("stat_value")).collect()


def test_only_missing_tables_count_as_empty(spark):
    folder = run_folder(spark, "maybe")
    assert read_if_exists(spark, folder) is None
    spark.range(3).write.parquet(folder)
    assert read_if_exists(spark, folder).count() == 3
    broken = run_folder(spark, "broken")
    spark.createDataFrame([("not parquet",)], "value string").write.text(broken)
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_exists(spark, broken).count()
