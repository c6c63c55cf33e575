"""Properties that hold for any snapshot data."""

from __future__ import annotations

from pyspark.sql import functions as F

from pgfleet.operators import feed
from pgfleet.plans import activity, storage
from pgfleet.schemas import K
from pgfleet.sources.tables import FleetTables


def test_feed_rows_per_snapshot(spark, sf001):
    t = FleetTables(spark, sf001)
    per_snap = feed.activity_feed(t).groupBy(*K).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("stat_name").startswith("replication.streaming_")).alias("r")
    )
    roles = t.snapshots().select(*K, "is_in_recovery")
    bad = per_snap.join(roles, K).filter(
        F.when(F.col("is_in_recovery"), F.col("n") != 45).otherwise(F.col("n") != F.lit(46) + F.col("r"))
    )
    assert bad.count() == 0
    assert per_snap.count() == roles.count()


def test_shares_sum_to_at_most_100(spark, sf001):
    out = activity.top_queries(spark, sf001).groupBy(*K).agg(
        F.sum("calls_pct").alias("c"), F.sum("total_time_pct").alias("t"), F.sum("blk_rw_time_pct").alias("b")
    )
    assert out.filter((F.col("c") > 100) | (F.col("t") > 100) | (F.col("b") > 100)).count() == 0


def test_adding_a_server_changes_no_existing_result(spark, sf001):
    t = FleetTables(spark, sf001)
    servers = sorted(r[0] for r in t.raw("instance_state").select("instance_id").distinct().collect())
    keep = servers[:-1]
    frames = {name: t.raw(name).filter(F.col("instance_id").isin(*keep)) for name in ["instance_state", "sessions", "database_stats", "bgwriter", "replica_status"]}
    part = feed.activity_feed(FleetTables(spark, frames=frames))
    whole = feed.activity_feed(t).filter(F.col("instance_id").isin(*keep))
    assert part.exceptAll(whole).count() == 0 and whole.exceptAll(part).count() == 0


def test_partitioning_does_not_change_results(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = feed.activity_feed(FleetTables(spark, sf0001)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = feed.activity_feed(FleetTables(spark, sf0001)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_feed_history_rewrite_keeps_every_row_once(spark, sf0001):
    hist = storage.write_metric_history(spark, sf0001)
    direct = feed.activity_feed(FleetTables(spark, sf0001))
    stored = hist.drop("snapshot_date")
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
    assert hist.filter(F.col("snapshot_date") != F.to_date(F.col("snapshot_ts"))).count() == 0
