"""Day-bucketed series operations agree with whole-series windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pgfleet.operators.counters import counter_deltas
from pgfleet.operators.feed import COUNTER_METRICS, activity_feed
from pgfleet.operators.series import number_in_order, previous_points
from pgfleet.sources.tables import FleetTables


def test_previous_and_numbering_cross_days(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 11, 2)
    rows = []
    for inst in ("a", "b"):
        t = t0
        for _ in range(60):
            t += dt.timedelta(minutes=rng.choice([7, 90, 600, 2000]))
            rows.append((inst, t, rng.choice([None, rng.randint(0, 9)])))
    df = spark.createDataFrame(rows, "s string, ts timestamp, v int")
    got = previous_points(df, ["s"], "ts", {"v": F.when(F.col("v").isNotNull(), F.struct("v", "ts"))})
    got = number_in_order(got, ["s"], "ts")
    w = Window.partitionBy("s").orderBy("ts")
    want = df.select(
        "s",
        "ts",
        F.last(F.when(F.col("v").isNotNull(), F.struct("v", "ts")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p"),
        F.row_number().over(w).alias("n"),
    )
    a = sorted((r["s"], r["ts"], r["v__prev"], r["_seq"]) for r in got.collect())
    b = sorted((r["s"], r["ts"], r["p"], r["n"]) for r in want.collect())
    assert a == b


def test_counter_deltas_match_feed_brute_force(spark, sf0001):
    t = FleetTables(spark, sf0001)
    feed_rows = activity_feed(t).filter(F.col("stat_name").isin(*COUNTER_METRICS)).toPandas()
    feed_rows = feed_rows.sort_values(["instance_id", "stat_name", "snapshot_ts"])
    expected = {}
    for (_, _), g in feed_rows.groupby(["instance_id", "stat_name"]):
        prev_v, prev_t = None, None
        for r in g.itertuples():
            v = None if r.stat_value != r.stat_value else int(r.stat_value)
            delta, reset = None, False
            if prev_t is not None and v is not None and prev_v is not None:
                if v >= prev_v:
                    delta = v - prev_v
                else:
                    reset = True
            expected[(r.instance_id, r.snapshot_ts.to_pydatetime(), r.stat_name)] = (delta, reset)
            prev_v, prev_t = v, r.snapshot_ts
    got = {(r["instance_id"], r["snapshot_ts"], r["stat_name"]): (r["delta"], r["is_reset"]) for r in counter_deltas(t).collect()}
    assert got == expected


def test_daily_health_matches_feed_rows(spark, sf0001):
    from pgfleet.operators.counters import counter_deltas, daily_health

    t = FleetTables(spark, sf0001)
    out = {(r["instance_id"], r["day"]): r for r in daily_health(t).collect()}
    rows = activity_feed(t).withColumn("day", F.to_date("snapshot_ts")).toPandas()
    for (inst, day), g in rows.groupby(["instance_id", "day"]):
        r = out[(inst, day)]
        assert r["snapshots"] == g["snapshot_ts"].nunique()
        total = g[g.stat_name == "pg_stat_activity.total"]["stat_value"]
        assert r["max_sessions"] == total.max()
        lags = g[g.stat_name.str.startswith("replication.streaming_")]["stat_value"].dropna()
        assert (r["max_replica_lag_b"] is None and lags.empty) or r["max_replica_lag_b"] == lags.max()
    d = counter_deltas(t, ["pg_stat_database.deadlocks"]).withColumn("day", F.to_date("snapshot_ts")).groupBy("instance_id", "day").agg(F.sum("delta").alias("s"))
    for inst, day, s in d.collect():
        assert out[(inst, day)]["deadlocks"] == s
