"""What a configuration change did to a server, and which tables its statements work on."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pgfleet.functions.expressions import names_mentioned
from pgfleet.operators import settings
from pgfleet.plans import feed
from pgfleet.schemas import TABLES
from pgfleet.sources.tables import FleetTables

DAY = dt.datetime(2026, 11, 2)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def frame(spark, table: str, rows: list[dict]):
    """Rows of a snapshot table; columns left out are NULL."""
    names = [f.name for f in TABLES[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLES[table])


def test_configuration_changes_leave_overrides_out(spark):
    values = [("b", 1, "1", "1"), ("b", 2, "2", "2"), ("a", 0, "x", "x"), ("a", 2, "y", "y"), ("c", 1, "1", "1"), ("c", 2, "5", "1"), ("d", 1, "1", "1"), ("d", 3, None, None)]
    rows = [dict(instance_id="s", name=n, snapshot_ts=at(h), setting=s, reset_val=r) for n, h, s, r in values]
    got = settings.configuration_changes(frame(spark, "settings", rows)).collect()
    assert {(r["changed_ts"], r["previous_ts"], tuple(r["parameters"])) for r in got} == {(at(2), at(0), ("a", "b")), (at(3), at(1), ("d",))}


@pytest.mark.parametrize("hours", [6, 1])
def test_change_impact_equals_a_comparison_of_its_periods(spark, sf001, hours):
    impact = feed.settings_change_impact(spark, sf001, hours).cache()
    changes = settings.configuration_changes(FleetTables(spark, sf001).raw("settings")).orderBy("changed_ts", "instance_id").collect()
    assert impact.select("instance_id", "changed_ts").distinct().count() == len(changes) > 0
    assert impact.groupBy("instance_id", "changed_ts", "stat_name").count().where("count > 1").isEmpty()
    span = dt.timedelta(hours=hours)
    for change in (changes[0], changes[-1]):
        first, last = (change[c].astimezone(dt.timezone.utc) for c in ("previous_ts", "changed_ts"))
        expected = feed.period_comparison(spark, sf001, (last, last + span), (first - span, first)).where(F.col("instance_id") == change["instance_id"])
        expected = {r["stat_name"]: (r["baseline_value"], r["period_value"], r["ratio"]) for r in expected.collect()}
        rows = impact.where((F.col("instance_id") == change["instance_id"]) & (F.col("changed_ts") == F.lit(change["changed_ts"]))).collect()
        assert {r["stat_name"] for r in rows} == set(expected)
        for r in rows:
            for got, want in zip((r["before_value"], r["after_value"], r["ratio"]), expected[r["stat_name"]]):
                assert got == (want if want is None else pytest.approx(want))
    impact.unpersist()


def test_names_mentioned(spark):
    texts = ["select * from orders o", "from my_orders, orders2, $orders", "x.orders;'order items'", "éorders orders\U0001f600", "a.b-c (order items)", r"\E+ a\Eb", "", "+"]
    names = ["orders", "order items", "b-c", "items", "+", r"a\Eb", "é", "(", "o"]
    rows = spark.createDataFrame([(t, names) for t in texts], "t string, names array<string>")
    word = r"[A-Za-z0-9_$\x80-\U0010ffff]"
    expected = [{n for n in names if re.search(f"(?<!{word}){re.escape(n)}(?!{word})", t)} for t in texts]
    assert [set(r[0]) for r in rows.select(names_mentioned("t", "names")).collect()] == expected
    assert expected[0] == {"orders", "o"} and not expected[1] and not expected[3]
