"""Metric registry, approximate reports and plan shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pgfleet.functions.expressions import age_us, utc_day
from pgfleet.operators import sessions as S
from pgfleet.plans import activity, catalog, feed, storage
from pgfleet.schemas import METRIC_DEFS
from pgfleet.sources import registry as R
from pgfleet.sources.tables import FleetTables


def test_registry_rules(spark):
    # Definitions made up for the test, covering each rule.
    defs = [
        ("ok.one", "g", "SELECT 1", None),
        ("ok.one", "g", "SELECT 1", None),  # exact repeat counts once
        ("shared", "g", "SELECT 2", "x"),
        ("shared", "h", "SELECT 2", "x"),
        ("x" * 30, "g", "SELECT 3", None),
        ("y" * 31, "g", "SELECT 4", None),
        ("no.group", None, "SELECT 5", None),
        ("no.query", "g", None, None),
        ("Shared", "g", "SELECT 6", None),  # names compare case-sensitively
        ("конверсия.x", "g", "SELECT 7", None),
    ]
    out = {(r["stat_name"], r["stat_group"]): r for r in R.load_registry(spark.createDataFrame(defs, METRIC_DEFS)).collect()}
    assert len(out) == 9
    assert out[("ok.one", "g")]["valid"] and out[("ok.one", "g")]["reason"] is None
    assert not out[("shared", "g")]["valid"] and not out[("shared", "h")]["valid"]
    assert out[("x" * 30, "g")]["valid"] and not out[("y" * 31, "g")]["valid"]
    assert not out[("no.group", None)]["valid"] and not out[("no.query", "g")]["valid"]
    assert out[("Shared", "g")]["valid"] and out[("конверсия.x", "g")]["valid"]


def test_custom_metrics_keyed_scalar_and_failures(spark, sf0001):
    storage.register_views(spark, sf0001)
    # Definitions made up for the test.
    defs = spark.createDataFrame(
        [
            ("table_size.orders_size", "table_size", "SELECT instance_id, snapshot_ts, 73728 FROM instance_state LIMIT 1;", None),
            ("table_size.orders_idx_size_xx", "table_size", "SELECT 32768;  ", None),
            ("none.rows", "empty", "SELECT count(*) FROM sessions WHERE pid < 0 GROUP BY pid", None),
            ("text.value", "text", "SELECT 'many'", None),
            ("bad.ddl", "bad", "DROP TABLE sessions", None),
            ("bad.rows", "rows", "SELECT * FROM (VALUES (1), (2)) t(v)", None),
        ],
        METRIC_DEFS,
    )
    got = sorted((r["stat_name"], r["stat_value"], r["instance_id"] is None) for r in R.custom_metrics(spark, defs, "table_size").collect())
    assert got == [("table_size.orders_idx_size_xx", 32768, True), ("table_size.orders_size", 73728, False)]
    assert [(r["stat_value"], r["instance_id"]) for r in R.custom_metrics(spark, defs, "empty").collect()] == [(None, None)]
    assert [r["stat_value"] for r in R.custom_metrics(spark, defs, "text").collect()] == [None]
    assert R.custom_metrics(spark, defs, "no-such-group").count() == 0
    with pytest.raises(R.MetricQueryError, match="bad.ddl"):
        R.custom_metrics(spark, defs, "bad")
    with pytest.raises(R.MetricQueryError, match="bad.rows"):
        R.custom_metrics(spark, defs, "rows")


def test_approx_distinct_clients_within_bound(spark, sf001):
    t = FleetTables(spark, sf001)
    got = {(r[0], r[1]): r[2] for r in S.approx_distinct_clients(t.raw("sessions")).collect()}
    exact = (
        t.raw("sessions").filter(F.col("client_addr").isNotNull())
        .groupBy("instance_id", utc_day("snapshot_ts").alias("day"))
        .agg(F.countDistinct("client_addr"))
        .collect()
    )
    assert len(got) == len(exact)
    for inst, day, n in exact:
        assert abs(got[(inst, day)] - n) <= max(0.05 * n, 0.5)


def test_session_age_quantiles_positions(spark, sf001):
    t = FleetTables(spark, sf001)
    out = {(r["instance_id"], r["day"]): r for r in S.session_age_quantiles(t.clean("sessions")).collect()}
    ages = (
        t.clean("sessions").filter((F.col("state") == "active") & F.col("query_start").isNotNull())
        .select("instance_id", utc_day("snapshot_ts").alias("day"), (age_us("query_start") / 1000.0).alias("a"))
        .toPandas()
    )
    for (inst, day), g in ages.groupby(["instance_id", "day"]):
        vals = sorted(g["a"])
        n = len(vals)
        r = out[(inst, day)]
        assert r["n"] == n and r["max_ms"] == vals[-1]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_frequent_queries_complete(spark, sf001):
    t = FleetTables(spark, sf001)
    got = {(r["day"], r["query"]): r["samples"] for r in S.frequent_active_queries(t.clean("sessions")).collect()}
    act = t.clean("sessions").filter((F.col("state") == "active") & F.col("query").isNotNull()).withColumn("day", utc_day("snapshot_ts"))
    n = dict(act.groupBy("day").count().collect())
    for day, q, c in act.groupBy("day", "query").count().collect():
        if c >= 0.01 * n[day]:
            assert got[(day, q)] == c
        elif c < 0.009 * n[day]:
            assert (day, q) not in got


BATCH_PLANS = [
    (feed, "activity_feed"),
    (feed, "counter_deltas"),
    (activity, "blocked_queries"),
    (activity, "top_queries"),
    (activity, "statement_deltas"),
    (catalog, "db_tables_size"),
    (catalog, "db_objects"),
]


@pytest.mark.parametrize("module,name", BATCH_PLANS)
def test_plans_have_no_python_or_cartesian_steps(spark, sf0001, module, name):
    plan = getattr(module, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_session_metrics_pre_aggregate_before_each_exchange(spark, sf0001):
    """Copies are dropped map-side on narrow rows and metrics are pre-aggregated per K."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = feed.session_metrics(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    assert "SortAggregate" not in plan
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and "sessions" not in line:
            below = next(x for x in lines[i + 1 :] if x.strip())
            assert "HashAggregate" in below, f"no map-side aggregate below: {line.strip()}"
    by_pid = [x for x in lines if "Exchange hashpartitioning" in x and "pid#" in x]
    assert len(by_pid) == 1 and "query#" not in by_pid[0]
